"""Applying logged evidence requests: screenshot uploads and verifier decisions.

Requests are resolved per shift in arrival order with window aggregates over the (small) set
of requests for each shift; the table state is then updated with joins, never row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigspark.functions.common import stable_id
from gigspark.session import checkpoint_root
from gigspark.sources.requests import J, first_reason, outcome_cols, requests_of

IMAGE_TYPES = ("image/jpeg", "image/png", "image/webp")
DECISIONS = ("Confirmed", "Flagged", "Unverifiable")


def _judged_uploads(shifts: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Upload requests with their ``reason`` of rejection, which no other request can change."""
    reqs = requests_of(api_requests, "/screenshots")
    body_ok = (J.is_object() & J.is_str("shift_id") & J.is_str("content_type") & J.is_str("image_url"))
    r = reqs.select("request_id", "actor_id", "received_at", "arrival", body_ok.alias("body_ok"),
                    J.str("shift_id").alias("shift_id"), J.str("content_type").alias("content_type"),
                    J.str("image_url").alias("image_url"))
    owners = shifts.select(F.col("id").alias("shift_id"), F.col("worker_id").alias("owner"))
    r = r.join(owners, "shift_id", "left")
    reason = first_reason(
        (~F.col("body_ok"), "invalid body"),
        (~F.col("content_type").isin(*IMAGE_TYPES), "unsupported type"),
        (F.col("owner").isNull() | (F.col("actor_id").isNull()) | (F.col("owner") != F.col("actor_id")), "denied"))
    return r.withColumn("reason", reason)


def _read_decisions(api_requests: DataFrame) -> DataFrame:
    reqs = requests_of(api_requests, "/screenshots/{id}/verify")
    note_t = J.type_of("note")
    body_ok = J.is_object() & J.is_str("status") & (note_t.isNull() | note_t.isin("STRING", "VOID"))
    return reqs.select("request_id", "actor_id", "received_at", "arrival",
                       F.col("path_id").alias("shift_id"), F.coalesce(body_ok, F.lit(False)).alias("body_ok"),
                       J.str("status").alias("decision"), J.str("note").alias("note"))


def _note_ok() -> Column:
    return (F.col("decision") == F.lit("Confirmed")) | (F.coalesce(F.length("note"), F.lit(0)) > 0)


def upsert_screenshots(screenshots: DataFrame, shifts: DataFrame,
                       api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply uploads: insert Pending evidence or replace the image of existing evidence and
    reset it to Pending (other fields kept). Returns (outcomes, new screenshots state)."""
    r = _judged_uploads(shifts, api_requests)
    outcomes = r.select("request_id", *outcome_cols(F.col("reason")),
                        F.when(F.col("body_ok"), F.col("shift_id")).alias("shift_id"))
    accepted = r.filter(F.col("reason").isNull())
    last = (accepted.groupBy("shift_id")
            .agg(F.max_by(F.struct("request_id", "image_url", "received_at"), "arrival").alias("u"))
            .select("shift_id", F.col("u.request_id").alias("request_id"),
                    F.col("u.image_url").alias("new_url"), F.col("u.received_at").alias("received_at")))
    updated = (screenshots.join(last.select("shift_id", "new_url"), "shift_id", "left")
               .withColumn("image_url", F.coalesce("new_url", "image_url"))
               .withColumn("status", F.when(F.col("new_url").isNotNull(), F.lit("Pending"))
                           .otherwise(F.col("status")))
               .select(*screenshots.columns))
    inserts = (last.join(screenshots.select("shift_id").distinct(), "shift_id", "left_anti")
               .select(stable_id(F.lit("screenshot"), F.col("request_id").cast("string")).alias("id"),
                       "shift_id", F.lit(None).cast("string").alias("verifier_id"),
                       F.col("new_url").alias("image_url"), F.lit("Pending").alias("status"),
                       F.lit(None).cast("string").alias("verification_note"),
                       F.lit(None).cast("timestamp").alias("verified_at"),
                       F.col("received_at").alias("created_at")))
    return outcomes, updated.unionByName(inserts)


def apply_verifications(screenshots: DataFrame, api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply verifier decisions on Pending evidence in arrival order. For each shift the first
    request that passes every check is accepted; later ones find the evidence already decided.
    Returns (outcomes, new screenshots state)."""
    r = _read_decisions(api_requests)
    # The evidence row a decision applies to: the earliest row recorded for the shift.
    current = (screenshots.groupBy("shift_id")
               .agg(F.min_by(F.struct("id", "status"), F.struct("created_at", "id")).alias("row"))
               .select("shift_id", F.col("row.id").alias("target_id"),
                       F.col("row.status").alias("initial_status")))
    r = r.join(current, "shift_id", "left")
    passes = F.col("body_ok") & F.col("decision").isin(*DECISIONS) & F.col("target_id").isNotNull()
    r = r.withColumn("passes", passes).withColumn("note_ok", _note_ok())
    w = Window.partitionBy("shift_id")
    first_ok = F.min(F.when(F.col("passes") & F.col("note_ok") & (F.col("initial_status") == "Pending"),
                            F.col("arrival"))).over(w)
    r = r.withColumn("first_ok", first_ok)
    winner = F.max(F.when(F.col("arrival") == F.col("first_ok"), F.col("decision"))).over(w)
    r = r.withColumn("winner_status", winner)
    reason = first_reason(
        (~F.col("body_ok"), "invalid body"),
        (~F.col("decision").isin(*DECISIONS), "invalid status"),
        (F.col("target_id").isNull(), "not found"),
        (F.col("initial_status") != F.lit("Pending"), "already"),
        (F.col("first_ok").isNotNull() & (F.col("arrival") > F.col("first_ok")), "already"),
        (~F.col("note_ok"), "note required"))
    reason = (F.when(reason == "already",
                     F.concat(F.lit("already "), F.when(F.col("initial_status") != F.lit("Pending"),
                                                       F.col("initial_status")).otherwise(F.col("winner_status"))))
              .otherwise(reason))
    r = r.withColumn("reason", reason)
    outcomes = r.select("request_id", *outcome_cols(F.col("reason")), "shift_id",
                        F.when(F.col("reason").isNull(), F.col("decision")).alias("new_status"))
    acc = r.filter(F.col("reason").isNull()).select(
        F.col("target_id").alias("id"), F.col("decision").alias("d_status"),
        F.col("actor_id").alias("d_verifier"), F.col("note").alias("d_note"),
        F.col("received_at").alias("d_at"))
    hit = F.col("d_status").isNotNull()
    state = (screenshots.join(acc, "id", "left")
             .withColumn("status", F.when(hit, F.col("d_status")).otherwise(F.col("status")))
             .withColumn("verifier_id", F.when(hit, F.col("d_verifier")).otherwise(F.col("verifier_id")))
             .withColumn("verification_note", F.when(hit, F.col("d_note")).otherwise(F.col("verification_note")))
             .withColumn("verified_at", F.when(hit, F.col("d_at")).otherwise(F.col("verified_at")))
             .select(*screenshots.columns))
    return outcomes, state


def settle_evidence(screenshots: DataFrame, shifts: DataFrame,
                    api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply uploads and decisions in one arrival order, each judged on the evidence as it then is.

    Every accepted upload of a shift opens a round in which its evidence is Pending until the first
    valid decision. Of several screenshots of a shift the earliest is judged and all are changed.
    Returns (outcomes with ``status_after``, the inserted and replaced screenshots as whole rows).
    """
    uploads = _judged_uploads(shifts, api_requests).select(
        "request_id", "actor_id", "received_at", "arrival", F.when(F.col("body_ok"), F.col("shift_id")).alias("shift_id"),
        "image_url", F.col("reason").alias("upload_reason"), F.lit("/screenshots").alias("route"))
    decisions = _read_decisions(api_requests).withColumn("route", F.lit("/screenshots/{id}/verify"))
    stored = (screenshots.groupBy("shift_id").agg(F.min_by(F.struct("status"), F.struct("created_at", "id")).alias("stored")))
    is_upload = F.col("route") == "/screenshots"
    opens = is_upload & F.col("upload_reason").isNull()
    # Requests that name no shift are kept apart from one another.
    own = F.coalesce("shift_id", F.concat(F.lit("request "), F.col("request_id").cast("string")))
    so_far = Window.partitionBy("own").orderBy("arrival").rowsBetween(Window.unboundedPreceding, 0)
    in_round = Window.partitionBy("own", "round").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    r = (uploads.unionByName(decisions, allowMissingColumns=True).join(stored, "shift_id", "left")
         .withColumn("own", own).withColumn("round", F.sum(opens.cast("int")).over(so_far))
         .withColumn("found", (F.col("round") > 0) | F.col("stored").isNotNull())
         .withColumn("start", F.when(F.col("round") > 0, "Pending").otherwise(F.col("stored.status"))))
    valid = (~is_upload & F.col("body_ok") & F.col("decision").isin(*DECISIONS) & _note_ok()
             & F.col("start").eqNullSafe("Pending"))
    r = r.withColumn("before", F.coalesce(F.first(F.when(valid, F.col("decision")), ignorenulls=True).over(in_round), "start"))
    refused = first_reason(
        (~F.col("body_ok"), "invalid body"),
        (~F.col("decision").isin(*DECISIONS), "invalid status"),
        (~F.col("found"), "not found"),
        (~F.col("before").eqNullSafe("Pending"), F.concat(F.lit("already "), F.coalesce("before", F.lit("null")))),
        (~_note_ok(), "note required"))
    r = r.withColumn("reason", F.when(is_upload, F.col("upload_reason")).otherwise(refused))
    decided = ~is_upload & F.col("reason").isNull()
    checkpoint_root(screenshots.sparkSession)
    r = r.withColumn("status_after", F.when(decided, F.col("decision")).otherwise(F.col("before"))).checkpoint()
    outcomes = r.select("request_id", "route", *outcome_cols(F.col("reason")), "shift_id", "status_after")
    last = r.filter(F.col("reason").isNull()).groupBy("shift_id").agg(
        F.max_by("status_after", "arrival").alias("new_status"),
        F.max_by("image_url", F.when(is_upload, F.col("arrival"))).alias("new_url"),
        F.min_by(F.struct("request_id", "received_at"), F.when(is_upload, F.col("arrival"))).alias("first"),
        F.max(F.when(decided, F.struct("arrival", "actor_id", "note"))).alias("by"))
    by = F.col("by").isNotNull()
    # A shift without stored evidence joins to nulls and gets the row of its first upload.
    changed = last.join(screenshots, "shift_id", "left").select(
        F.coalesce("id", stable_id(F.lit("screenshot"), F.col("first.request_id").cast("string"))).alias("id"), "shift_id",
        F.when(by, F.col("by.actor_id")).otherwise(F.col("verifier_id")).alias("verifier_id"),
        F.coalesce("new_url", "image_url").alias("image_url"), F.col("new_status").alias("status"),
        F.when(by, F.col("by.note")).otherwise(F.col("verification_note")).alias("verification_note"),
        F.when(by, F.col("by.arrival.received_at")).otherwise(F.col("verified_at")).alias("verified_at"),
        F.when(F.col("id").isNull(), F.col("first.received_at")).otherwise(F.col("created_at")).alias("created_at"))
    return outcomes, changed.select(*screenshots.columns)
