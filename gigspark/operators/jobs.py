"""The jobs board: browsing, lookups and logged posts, edits, deletions and applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigspark.functions.common import global_page, stable_id
from gigspark.operators.people import _apply_patch, _patch
from gigspark.sources.requests import J, first_reason, outcome_cols, requests_of
from gigspark.sources.schemas import SCHEMAS

JOB_FIELDS = ["title", "description", "budget", "skills", "status"]


def browse_jobs(jobs: DataFrame, status: str = "open", skip: int = 0, limit: int = 20) -> DataFrame:
    """Jobs of one status, newest first (ties by id), positions skip+1 .. skip+limit."""
    if skip < 0 or not 1 <= limit <= 100:
        raise ValueError("skip must be >= 0 and limit between 1 and 100")
    page = global_page(jobs.filter(F.col("status") == F.lit(status)),
                       [F.col("created_at").desc(), F.col("id")], skip, limit)
    return page.select("position", *jobs.columns)


def lookup_jobs(jobs: DataFrame, ids: DataFrame) -> DataFrame:
    """Resolve job ids (column ``id``); ids not found come back with found = false."""
    k = ids.select(F.col("id").alias("lookup_id")).distinct()
    j = k.join(jobs.withColumnRenamed("id", "lookup_id"), "lookup_id", "left")
    return j.select("lookup_id", F.col("owner_id").isNotNull().alias("found"), "owner_id", "title",
                    "budget", "status", "created_at")


def _title_ok(c):
    return (F.length(c) >= 5) & (F.length(c) <= 255)


def post_jobs(api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accept job posts whose title, description and budget pass the field rules.
    Returns (outcomes, job rows to append)."""
    reqs = requests_of(api_requests, "/jobs/")
    skills_t = J.type_of("skills")
    ok = (J.is_object() & J.is_str("title") & J.is_str("description") & J.is_num("budget")
          & (skills_t.isNull() | J.is_str_array("skills"))
          & _title_ok(J.str("title")) & (F.length(J.str("description")) >= 20) & (J.num("budget") > 0)
          & F.col("actor_id").isNotNull())
    r = reqs.select("request_id", "actor_id", "received_at", F.coalesce(ok, F.lit(False)).alias("ok"),
                    J.str("title").alias("title"), J.str("description").alias("description"),
                    J.num("budget").alias("budget"),
                    F.coalesce(J.str_array("skills"), F.array().cast("array<string>")).alias("skills"))
    r = r.withColumn("reason", first_reason((~F.col("ok"), "invalid body")))
    outcomes = r.select("request_id", *outcome_cols(F.col("reason")), "title")
    new = r.filter(F.col("reason").isNull()).select(
        stable_id(F.lit("job"), F.col("request_id").cast("string")).alias("id"),
        F.col("actor_id").alias("owner_id"), "title", "description", "budget", "skills",
        F.lit("open").alias("status"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))
    return outcomes, new.select(*SCHEMAS["jobs"].fieldNames())


def patch_jobs(api_requests: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Owner edits with partial-update semantics: per job and field the last accepted request
    wins; updated_at is the arrival of the last accepted request. Returns (outcomes, changed
    jobs, new jobs state)."""
    reqs = requests_of(api_requests, "/jobs/{id}", "PATCH")
    ok = J.is_object()
    for f, check in (("title", J.is_str("title") & _title_ok(J.str("title"))),
                     ("description", J.is_str("description")),
                     ("budget", J.is_num("budget") & (J.num("budget") > 0)),
                     ("skills", J.is_str_array("skills")),
                     ("status", J.is_str("status"))):
        ok = ok & (J.type_of(f).isNull() | check)
    owners = jobs.select(F.col("id").alias("path_id"), "owner_id")
    r = reqs.join(owners, "path_id", "left").select(
        "request_id", "actor_id", "arrival", "received_at", F.col("path_id").alias("id"), "owner_id",
        F.coalesce(ok, F.lit(False)).alias("ok"), J.str("title").alias("title"),
        J.str("description").alias("description"), J.num("budget").alias("budget"),
        J.str_array("skills").alias("skills"), J.str("status").alias("status"),
        *[J.present(f).alias(f"{f}__set") for f in JOB_FIELDS])
    reason = first_reason((~F.col("ok"), "invalid body"), (F.col("owner_id").isNull(), "not found"),
                          (F.col("actor_id").isNull() | (F.col("actor_id") != F.col("owner_id")), "forbidden"))
    r = r.withColumn("reason", reason)
    outcomes = r.select("request_id", *outcome_cols(F.col("reason")), F.col("id").alias("job_id"))
    patched = _patch(r.filter(F.col("reason").isNull()), "id", JOB_FIELDS)
    changed = (_apply_patch(jobs, patched, "id", JOB_FIELDS)
               .withColumn("updated_at", F.col("last_received_at"))
               .select("id", *JOB_FIELDS, "updated_at"))
    new_state = (jobs.join(changed.select("id"), "id", "left_anti")
                 .unionByName(jobs.join(changed.select("id"), "id", "left_semi")
                              .select("id", "owner_id", "created_at")
                              .join(changed, "id").select(*jobs.columns)))
    return outcomes, changed, new_state


def delete_jobs(api_requests: DataFrame, jobs: DataFrame,
                applications: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Owner deletions with the job's applications. Per job the owner's first request wins;
    later requests find it gone. Returns (outcomes, new jobs, new applications)."""
    reqs = requests_of(api_requests, "/jobs/{id}", "DELETE")
    owners = jobs.select(F.col("id").alias("path_id"), "owner_id")
    counts = applications.groupBy(F.col("job_id").alias("path_id")).agg(F.count(F.lit(1)).alias("apps"))
    r = reqs.join(owners, "path_id", "left").join(counts, "path_id", "left")
    is_owner = F.col("owner_id").isNotNull() & (F.col("actor_id") == F.col("owner_id"))
    w = Window.partitionBy("path_id")
    r = r.withColumn("first_ok", F.min(F.when(is_owner, F.col("arrival"))).over(w))
    reason = first_reason((F.col("owner_id").isNull(), "not found"),
                          (F.col("first_ok").isNotNull() & (F.col("arrival") > F.col("first_ok")), "not found"),
                          (~F.coalesce(is_owner, F.lit(False)), "forbidden"))
    r = r.withColumn("reason", reason)
    outcomes = r.select("request_id", *outcome_cols(F.col("reason")), F.col("path_id").alias("job_id"),
                        F.when(F.col("reason").isNull(), F.coalesce("apps", F.lit(0))).otherwise(F.lit(0))
                        .cast("bigint").alias("removed_applications"))
    deleted = r.filter(F.col("reason").isNull()).select(F.col("path_id").alias("id")).distinct()
    return (outcomes, jobs.join(deleted, "id", "left_anti"),
            applications.join(deleted.withColumnRenamed("id", "job_id"), "job_id", "left_anti"))


def apply_to_jobs(api_requests: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store applications; rejects a non-positive proposed rate, unknown jobs and the
    applicant's own job. Returns (outcomes, application rows to append)."""
    reqs = requests_of(api_requests, "/jobs/{id}/apply")
    rate_t = J.type_of("proposed_rate")
    letter_t = J.type_of("cover_letter")
    ok = (J.is_object() & (letter_t.isNull() | letter_t.isin("STRING", "VOID"))
          & (rate_t.isNull() | (rate_t == "VOID") | (J.is_num("proposed_rate") & (J.num("proposed_rate") > 0))))
    owners = jobs.select(F.col("id").alias("path_id"), "owner_id")
    r = reqs.join(owners, "path_id", "left").select(
        "request_id", "actor_id", "received_at", F.col("path_id").alias("job_id"), "owner_id",
        F.coalesce(ok, F.lit(False)).alias("ok"), J.str("cover_letter").alias("cover_letter"),
        J.num("proposed_rate").alias("proposed_rate"))
    reason = first_reason((~F.col("ok"), "invalid body"), (F.col("owner_id").isNull(), "not found"),
                          (F.col("actor_id") == F.col("owner_id"), "own job"))
    r = r.withColumn("reason", reason)
    outcomes = r.select("request_id", *outcome_cols(F.col("reason")), "job_id")
    new = r.filter(F.col("reason").isNull()).select(
        stable_id(F.lit("application"), F.col("request_id").cast("string")).alias("id"), "job_id",
        F.col("actor_id").alias("applicant_id"), "cover_letter", "proposed_rate",
        F.lit("pending").alias("status"), F.col("received_at").alias("applied_at"))
    return outcomes, new.select(*SCHEMAS["applications"].fieldNames())


def settle_jobs(api_requests: DataFrame, jobs: DataFrame,
                applications: DataFrame) -> tuple[DataFrame, dict[str, tuple[DataFrame, DataFrame]]]:
    """Apply edits, deletions and applications in one arrival order: what comes after a job's accepted
    deletion finds no job. Returns (outcomes with ``applications_after``, per table the inserted or
    replaced rows and the deleted keys)."""
    deletions, _, _ = delete_jobs(api_requests, jobs, applications)
    edits, edited, state = patch_jobs(api_requests, jobs)
    requests, new = apply_to_jobs(api_requests, jobs)
    every = None
    for kind, part in (("delete", deletions), ("edit", edits), ("apply", requests)):
        part = part.select("request_id", "job_id", "reason", F.lit(kind).alias("kind"))
        every = part if every is None else every.unionByName(part)
    arrivals = api_requests.select("request_id", "received_at", "route").dropDuplicates(["request_id"])
    stored = (jobs.select(F.col("id").alias("job_id")).distinct()
              .join(applications.groupBy("job_id").agg(F.count("*").alias("stored")), "job_id", "left")
              .select("job_id", F.coalesce("stored", F.lit(0)).alias("stored")))
    own = F.coalesce("job_id", F.concat(F.lit("request "), F.col("request_id").cast("string")))
    so_far = Window.partitionBy(own).orderBy("received_at", "request_id").rowsBetween(Window.unboundedPreceding, 0)
    accepted = F.col("reason").isNull()
    r = (every.dropDuplicates(["request_id"]).join(arrivals, "request_id").join(stored, "job_id", "left")
         .withColumn("removes", accepted & (F.col("kind") == "delete"))
         .withColumn("gone", F.max("removes").over(so_far))
         .withColumn("applied", F.sum((accepted & (F.col("kind") == "apply")).cast("int")).over(so_far)))
    late = F.col("gone") & ~F.col("removes") & ~F.col("reason").eqNullSafe("invalid body")
    left = F.when(F.col("gone") | F.col("stored").isNull(), 0).otherwise(F.col("stored") + F.col("applied"))
    outcomes = (r.withColumn("reason", F.when(late, "not found").otherwise(F.col("reason")))
                .select("request_id", "route", *outcome_cols(F.col("reason")), "job_id",
                        left.cast("bigint").alias("applications_after")))
    gone = deletions.filter(accepted).select("job_id").distinct()
    gone_ids = gone.select(F.col("job_id").alias("id"))
    kept = state.join(edited.select("id"), "id", "left_semi").join(gone_ids, "id", "left_anti")
    return outcomes, {"jobs": (kept.select(*jobs.columns), gone_ids),
                      "applications": (new.join(gone, "job_id", "left_anti").select(*applications.columns),
                                       applications.join(gone, "job_id", "left_semi").select("id"))}


def list_applicants(applications: DataFrame, jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Applications of the requested jobs (columns job_id, actor_id) that the requester owns."""
    owned = (requests.select("job_id", F.col("actor_id").alias("owner_id")).distinct()
             .join(jobs.select(F.col("id").alias("job_id"), "owner_id"), ["job_id", "owner_id"], "left_semi")
             .select("job_id").distinct())
    return applications.join(owned, "job_id", "left_semi").select(
        "job_id", "id", "applicant_id", "cover_letter", "proposed_rate", "status", "applied_at")


BROWSE_JOBS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS position, *
FROM jobs WHERE status = 'open' ORDER BY created_at DESC, id LIMIT 20
"""
