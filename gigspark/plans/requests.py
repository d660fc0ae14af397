"""Jobs that apply logged requests to the snapshot and write the new table states.

Each job reads the request log and the tables it changes, writes every new state (and the
rejected requests with their reasons) to a fresh output folder, and returns the per-request
outcomes as read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigspark.operators import evidence_writes, grievance_writes, jobs, people, shift_ingest
from gigspark.session import output_dir
from gigspark.sources.intake import request_log_intake
from gigspark.sources.tables import Tables, write_added_rows, write_changes, write_table


def _publish(spark: SparkSession, out: str, outcomes: DataFrame, states: dict[str, DataFrame],
             added: dict[str, DataFrame] | None = None, base_dir: str | None = None) -> DataFrame:
    """Write full new states (``states``) and, for append-only changes, only the added rows
    (``added``) with a manifest naming the base table; then the outcomes and the rejects."""
    for name, df in states.items():
        write_table(df, f"{out}/{name}", name)
    for name, df in (added or {}).items():
        write_added_rows(spark, df, f"{out}/{name}", name, base_dir)
    outcomes.write.mode("errorifexists").parquet(f"{out}/outcomes")
    result = spark.read.parquet(f"{out}/outcomes")
    if "outcome" in result.columns:
        result.filter(F.col("outcome") == "rejected").write.mode("errorifexists").parquet(f"{out}/rejected")
    return result


def _changed(state: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Whole rows of ``state`` whose key is in ``keys``."""
    return state.join(keys.select(key).distinct(), key, "left_semi")


def _publish_changes(spark: SparkSession, out: str, outcomes: DataFrame, changes: dict, base_dir: str) -> DataFrame:
    """Write, per table, only the replaced or inserted rows and the deleted keys (merged with
    the base table on read by ``read_state``); then the outcomes and the rejects."""
    for name, (upserts, deleted) in changes.items():
        write_changes(spark, upserts, f"{out}/{name}", name, base_dir, deleted)
    return _publish(spark, out, outcomes, {})


def upsert_screenshots_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, state = evidence_writes.upsert_screenshots(t.screenshots, t.shifts, t.api_requests)
    touched = outcomes.filter(F.col("outcome") == "accepted").select("shift_id")
    changed = state.join(touched.distinct(), "shift_id", "left_semi")
    return _publish_changes(spark, out_dir or output_dir(spark, "upsert_screenshots"), outcomes,
                            {"screenshots": (changed, None)}, tables_dir)


def apply_verifications_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, state = evidence_writes.apply_verifications(t.screenshots, t.api_requests)
    decided = outcomes.filter(F.col("outcome") == "accepted").select("shift_id").distinct()
    changed = state.join(decided, "shift_id", "left_semi").join(
        t.screenshots.join(decided, "shift_id", "left_semi").select("id", F.col("status").alias("_old"))
        .filter(F.col("_old") == "Pending"), "id", "left_semi")
    return _publish_changes(spark, out_dir or output_dir(spark, "apply_verifications"), outcomes,
                            {"screenshots": (changed.filter(F.col("status") != "Pending"), None)}, tables_dir)


def ingest_grievances_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, g, tags = grievance_writes.ingest_grievances(t.api_requests, t.users)
    return _publish(spark, out_dir or output_dir(spark, "ingest_grievances"), outcomes, {},
                    {"grievances": g, "grievance_tags": tags}, tables_dir)


def ingest_comments_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, c = grievance_writes.ingest_comments(t.api_requests, t.grievances)
    return _publish(spark, out_dir or output_dir(spark, "ingest_comments"), outcomes, {},
                    {"grievance_comments": c}, tables_dir)


def add_advocate_tags_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, tags = grievance_writes.add_advocate_tags(t.api_requests, t.grievances, t.grievance_tags,
                                                        t.user_roles, t.roles)
    return _publish(spark, out_dir or output_dir(spark, "add_advocate_tags"), outcomes, {},
                    {"grievance_tags": tags}, tables_dir)


def record_shifts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, shifts = shift_ingest.record_shifts(t.api_requests)
    return _publish(spark, out_dir or output_dir(spark, "record_shifts"), outcomes, {},
                    {"shifts": shifts}, tables_dir)


def import_shift_csv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = out_dir or output_dir(spark, "import_shift_csv")
    rows, _, _ = shift_ingest.import_shift_csv(t.api_requests)
    received = shift_ingest.csv_files(t.api_requests).select("request_id", "received_at")
    rows.join(received, "request_id").write.mode("errorifexists").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    shift_ingest.csv_report(written, received).write.mode("errorifexists").json(f"{out}/report")
    write_added_rows(spark, shift_ingest.csv_new_shifts(written), f"{out}/shifts", "shifts", tables_dir)
    return written.select(
        "request_id", "worker_id", "row", "status", "reason", "platform", "shift_date", "hours_worked",
        "gross_earned", "platform_deductions", "net_received", "notes")


def register_users_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, users, links = people.register_users(t.api_requests, t.users, t.roles)
    return _publish(spark, out_dir or output_dir(spark, "register_users"), outcomes, {},
                    {"users": users, "user_roles": links}, tables_dir)


def patch_users_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = out_dir or output_dir(spark, "patch_users")
    outcomes, touched, users = people.patch_users(t.api_requests, t.users)
    _publish_changes(spark, out, outcomes, {"users": (_changed(users, touched), None)}, tables_dir)
    touched.write.mode("errorifexists").parquet(f"{out}/touched")
    return spark.read.parquet(f"{out}/touched")


def upsert_profiles_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = out_dir or output_dir(spark, "upsert_profiles")
    outcomes, touched, profiles = people.upsert_profiles(t.api_requests, t.user_profiles)
    _publish_changes(spark, out, outcomes, {"user_profiles": (touched, None)}, tables_dir)
    touched.write.mode("errorifexists").parquet(f"{out}/touched")
    return spark.read.parquet(f"{out}/touched")


def post_jobs_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, new = jobs.post_jobs(t.api_requests)
    return _publish(spark, out_dir or output_dir(spark, "post_jobs"), outcomes, {}, {"jobs": new}, tables_dir)


def patch_jobs_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = out_dir or output_dir(spark, "patch_jobs")
    outcomes, changed, state = jobs.patch_jobs(t.api_requests, t.jobs)
    _publish_changes(spark, out, outcomes, {"jobs": (_changed(state, changed), None)}, tables_dir)
    changed.write.mode("errorifexists").parquet(f"{out}/changed")
    return spark.read.parquet(f"{out}/changed")


def delete_jobs_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, _, _ = jobs.delete_jobs(t.api_requests, t.jobs, t.applications)
    out = out_dir or output_dir(spark, "delete_jobs")
    outcomes.write.mode("errorifexists").parquet(f"{out}/outcomes")
    written = spark.read.parquet(f"{out}/outcomes")
    gone = written.filter(F.col("outcome") == "accepted").select(F.col("job_id").alias("id")).distinct()
    gone_apps = t.applications.join(gone.withColumnRenamed("id", "job_id"), "job_id", "left_semi").select("id")
    empty_jobs = t.jobs.limit(0)
    write_changes(spark, empty_jobs, f"{out}/jobs", "jobs", tables_dir, gone)
    write_changes(spark, t.applications.limit(0), f"{out}/applications", "applications", tables_dir, gone_apps)
    written.filter(F.col("outcome") == "rejected").write.mode("errorifexists").parquet(f"{out}/rejected")
    return written


def apply_to_jobs_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes, apps = jobs.apply_to_jobs(t.api_requests, t.jobs)
    return _publish(spark, out_dir or output_dir(spark, "apply_to_jobs"), outcomes, {},
                    {"applications": apps}, tables_dir)


def settle_evidence_log_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Uploads and decisions in one arrival order; writes the changed screenshots."""
    t = Tables(spark, tables_dir)
    outcomes, changed = evidence_writes.settle_evidence(t.screenshots, t.shifts, t.api_requests)
    return _publish_changes(spark, out_dir or output_dir(spark, "settle_evidence_log"), outcomes.drop("route"),
                            {"screenshots": (changed, None)}, tables_dir)


def settle_job_log_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job edits, deletions and applications in one arrival order; writes the changes of both tables."""
    t = Tables(spark, tables_dir)
    outcomes, changes = jobs.settle_jobs(t.api_requests, t.jobs, t.applications)
    return _publish_changes(spark, out_dir or output_dir(spark, "settle_job_log"), outcomes.drop("route"),
                            changes, tables_dir)


def request_log_intake_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated, ranked log and quarantine requests whose body is unusable."""
    t = Tables(spark, tables_dir)
    out = out_dir or output_dir(spark, "request_log_intake")
    log = request_log_intake(t.api_requests, with_body=True)
    log.drop("body").write.mode("errorifexists").parquet(f"{out}/log")
    log.filter(~F.col("body_ok")).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/log")
