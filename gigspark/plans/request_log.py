"""Apply the whole request log to the snapshot, at once or resumably in arrival batches.

Requests take effect in arrival order (received_at, then request_id). Only two groups of routes act
on each other's results: uploads with decisions, and job edits with deletions and applications. Each
group is settled as one sequence; the other routes only add rows or edit their own, so their order
among each other cannot show. One batch and many therefore give the same outcomes and tables.

Only changes are written: inserted and replaced rows and deleted keys, merged with the snapshot on
read by ``gigspark.sources.tables.read_state``.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigspark.operators import evidence_writes, grievance_writes, jobs, people, shift_ingest
from gigspark.session import checkpoint_root, output_dir
from gigspark.sources import payloads
from gigspark.sources.schemas import KEYS, SNAPSHOT_TABLES
from gigspark.sources.tables import (Tables, path_exists, read_deleted_keys, read_state, read_written_table,
                                     write_changes)

#: Per table: whole rows to insert or replace, and keys to delete, if any.
Changes = dict[str, tuple[DataFrame, DataFrame | None]]


def _tag(outcomes: DataFrame, route: str) -> DataFrame:
    return outcomes.select("request_id", F.lit(route).alias("route"), "outcome", "reason")


def apply_log(t: dict[str, DataFrame], api_requests: DataFrame) -> tuple[DataFrame, Changes]:
    """One outcome per request, and what changes in the tables ``t``."""
    checkpoint_root(api_requests.sparkSession)
    log = api_requests.dropDuplicates(["request_id"]).checkpoint()
    changes: Changes = {}
    registered, new_users, links = people.register_users(log, t["users"], t["roles"])
    new_users = new_users.checkpoint()
    users = t["users"].unionByName(new_users)
    patched, touched, edited = people.patch_users(log, users)
    touched_ids = touched.select("id").unionByName(new_users.select("id")).distinct()
    changes["users"] = edited.join(touched_ids, "id", "left_semi"), None
    changes["user_roles"] = links, None
    profiled, profiles, _ = people.upsert_profiles(log, t["user_profiles"])
    changes["user_profiles"] = profiles, None
    recorded, shifts = shift_ingest.record_shifts(log)
    rows, _, imported = shift_ingest.import_shift_csv(log)
    shifts = shifts.unionByName(imported).checkpoint()
    changes["shifts"] = shifts, None
    files = log.filter(F.col("route") == "/shifts/import-csv").select("request_id")
    refused = F.col("refused")
    uploaded = shift_ingest.csv_report(rows, files).select(
        "request_id", F.when(refused, "rejected").otherwise("accepted").alias("outcome"),
        F.when(refused, "refused").alias("reason"))
    evidence, screenshots = evidence_writes.settle_evidence(t["screenshots"], t["shifts"].unionByName(shifts), log)
    changes["screenshots"] = screenshots, None
    complained, grievances, tags = grievance_writes.ingest_grievances(log, users)
    grievances = grievances.checkpoint()
    changes["grievances"] = grievances, None
    grievances = t["grievances"].unionByName(grievances)
    commented, comments = grievance_writes.ingest_comments(log, grievances)
    changes["grievance_comments"] = comments, None
    tagged, more_tags = grievance_writes.add_advocate_tags(
        log, grievances, t["grievance_tags"].unionByName(tags), t["user_roles"].unionByName(links), t["roles"])
    changes["grievance_tags"] = tags.unionByName(more_tags), None
    posted, new_jobs = jobs.post_jobs(log)
    new_jobs = new_jobs.checkpoint()
    board, board_changes = jobs.settle_jobs(log, t["jobs"].unionByName(new_jobs), t["applications"])
    edited_jobs, gone = board_changes["jobs"]
    unedited = new_jobs.join(edited_jobs.select("id").unionByName(gone), "id", "left_anti")
    changes |= board_changes | {"jobs": (edited_jobs.unionByName(unedited.select(*edited_jobs.columns)), gone)}
    scored = payloads.parse_payloads(log).select(
        "request_id", F.when(F.col("ok"), "accepted").otherwise("rejected").alias("outcome"),
        F.when(~F.col("ok"), "invalid body").alias("reason"))
    outcomes = (evidence.select("request_id", "route", "outcome", "reason")
                .unionByName(board.select("request_id", "route", "outcome", "reason")))
    for route, part in {"/auth/register": registered, "/auth/me": patched, "/users/me": profiled, "/shifts": recorded,
                        "/shifts/import-csv": uploaded, "/grievances": complained, "/grievances/{id}/comments": commented,
                        "/grievances/{id}/tag": tagged, "/jobs/": posted, "/anomaly/detect": scored}.items():
        outcomes = outcomes.unionByName(_tag(part, route))
    return outcomes, changes


def apply_request_log_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole log; write the changes of every table and the outcomes; return the outcomes."""
    t = Tables(spark, tables_dir)
    out = out_dir or output_dir(spark, "apply_request_log")
    outcomes, changes = apply_log({n: t[n] for n in SNAPSHOT_TABLES}, t.api_requests)
    for name, (rows, deleted) in changes.items():
        write_changes(spark, rows, f"{out}/state/{name}", name, tables_dir, deleted)
    outcomes.write.parquet(f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")


def _with_earlier(spark: SparkSession, earlier: str, name: str, rows: DataFrame,
                  deleted: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """New changes joined with those that an earlier batch wrote."""
    key = KEYS[name]
    before = read_written_table(spark, f"{earlier}/{name}", name)
    replaced = rows.select(*key)
    if deleted is not None:
        replaced = replaced.unionByName(deleted.select(*key))
        deleted = deleted.select(*key).unionByName(read_deleted_keys(spark, f"{earlier}/{name}", name))
    return before.join(replaced.distinct(), key, "left_anti").select(*rows.columns).unionByName(rows), deleted


def _merged_batches(n: int) -> tuple[int, list[int]]:
    """On which batch the n-th builds (0 is the snapshot), and whose changes it takes in, latest first.

    The n-th batch holds the changes of as many batches as the largest power of two that divides n."""
    base, taken_in, i = n - (n & -n), [], n - 1
    while i > base:
        taken_in.append(i)
        i -= i & -i
    return base, taken_in


def resume_request_log_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           stop_after: int | None = None, batch_hours: int = 6) -> DataFrame:
    """Apply the log in batches of ``batch_hours`` arrival hours, after the last finished batch.

    ``stop_after`` stops after that many newly applied batches; calling again with the same
    ``out_dir`` goes on. Every attempt at a batch writes to a folder of its own and ends with a
    marker, so one that was cut short is passed over and the batch applied anew. Returns the outcomes
    of all finished batches.

    A batch writes its own changes on top of the state before it. Every second one also takes in the
    changes of the batch before, every fourth those of the last three and so on, so that reading a state
    merges few change sets and each change is written few times, however long the log.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or output_dir(spark, "resume_request_log")
    start = F.unix_seconds("received_at") - F.unix_seconds("received_at") % (batch_hours * 3600)
    log = t.api_requests.withColumn("batch", F.date_format(F.timestamp_seconds(start), "yyyyMMddHH"))
    state = {n: t[n] for n in SNAPSHOT_TABLES}
    result = spark.createDataFrame([], "request_id bigint, route string, outcome string, reason string, batch string")
    attempts, applied = [tables_dir], 0
    for batch in [r["batch"] for r in log.select("batch").distinct().orderBy("batch").collect()]:
        for n in count():
            attempt = f"{out}/batch={batch}/attempt={n}"
            done = path_exists(spark, f"{attempt}/finished/_SUCCESS")
            if done or not path_exists(spark, attempt):
                break
        if not done:
            if stop_after is not None and applied >= stop_after:
                break
            outcomes, changes = apply_log(state, log.filter(F.col("batch") == batch).drop("batch"))
            outcomes.write.parquet(f"{attempt}/outcomes")
            base, taken_in = _merged_batches(len(attempts))
            for name, (rows, deleted) in changes.items():
                for i in taken_in:
                    rows, deleted = _with_earlier(spark, attempts[i], name, rows, deleted)
                write_changes(spark, rows, f"{attempt}/{name}", name, attempts[base], deleted)
            spark.createDataFrame([(batch,)], "batch string").write.json(f"{attempt}/finished")
            applied += 1
        attempts.append(attempt)
        state |= {n: read_state(spark, f"{attempt}/{n}", n) for n in SNAPSHOT_TABLES if n != "roles"}
        result = result.unionByName(spark.read.parquet(f"{attempt}/outcomes").withColumn("batch", F.lit(batch)))
    return result
