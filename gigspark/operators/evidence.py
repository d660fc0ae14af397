"""Shift histories and pay-slip evidence: pages per worker and the verification queue.

Pages are computed for every worker at once with a per-worker ``row_number``; the rank filter
lets Spark keep only the first ``offset + limit`` rows per worker before the window shuffle.
Per-worker totals come from ``groupBy`` and are joined back, which stays balanced when one
worker owns a large share of all shifts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigspark.functions.common import global_page, page_within, python_date


def _shots(screenshots: DataFrame) -> DataFrame:
    return screenshots.select(F.col("shift_id").alias("id"), F.col("id").alias("screenshot_id"),
                              F.col("status").alias("shot_status"),
                              F.col("image_url").alias("screenshot_url"))


def _worker_filter(df: DataFrame, worker_id) -> DataFrame:
    if worker_id is None:
        return df
    ids = [worker_id] if isinstance(worker_id, str) else list(worker_id)
    return df.filter(F.col("worker_id").isin(ids))


def shift_history(shifts: DataFrame, screenshots: DataFrame, as_of=None, worker_id=None,
                  start=None, end=None, platform: str | None = None, limit: int = 100,
                  offset: int = 0) -> DataFrame:
    """Each worker's page of shifts in [start, end] (default the last 60 days), newest first,
    with screenshot status ('None' without one) and the worker's all-time shift count."""
    end_d = python_date(end) if end is not None else python_date(as_of)
    start_d = python_date(start) if start is not None else python_date(as_of) - dt.timedelta(days=60)
    shifts = _worker_filter(shifts, worker_id)
    totals = shifts.groupBy("worker_id").agg(F.count(F.lit(1)).alias("total"))
    s = shifts.filter(F.col("shift_date").between(F.lit(start_d), F.lit(end_d)))
    if platform is not None:
        s = s.filter(F.col("platform") == F.lit(platform))
    joined = s.join(_shots(screenshots), "id", "left")
    order = [F.col("shift_date").desc(), F.col("created_at").desc(), F.col("id").desc(),
             F.col("screenshot_id").desc()]
    paged = page_within(joined, ["worker_id"], order, offset, limit)
    return (paged.join(totals, "worker_id")
            .select("worker_id", F.col("rank").cast("int"), "id", "platform", "shift_date",
                    "hours_worked", "gross_earned", "platform_deductions", "net_received", "notes",
                    F.coalesce("shot_status", F.lit("None")).alias("screenshot_status"),
                    "screenshot_url", F.col("total").cast("bigint")))


def shift_history_full(shifts: DataFrame, screenshots: DataFrame, worker_id=None) -> DataFrame:
    """Every shift with its screenshot status, and per worker the number of joined rows."""
    joined = _worker_filter(shifts, worker_id).join(_shots(screenshots), "id", "left")
    totals = joined.groupBy("worker_id").agg(F.count(F.lit(1)).alias("total"))
    return (joined.join(totals, "worker_id")
            .select("worker_id", "id", "platform", "shift_date", "net_received",
                    F.coalesce("shot_status", F.lit("None")).alias("screenshot_status"),
                    "screenshot_url", F.col("total").cast("bigint")))


def worker_screenshots(screenshots: DataFrame, shifts: DataFrame, worker_id=None,
                       limit: int = 50, offset: int = 0) -> DataFrame:
    """Each worker's own screenshots, newest first, with the shift summary and their total."""
    s = _worker_filter(shifts, worker_id).select(
        F.col("id").alias("shift_id"), "worker_id",
        F.struct("platform", "shift_date", "net_received").alias("shift"))
    joined = screenshots.join(s, "shift_id")
    totals = joined.groupBy("worker_id").agg(F.count(F.lit(1)).alias("total"))
    paged = page_within(joined, ["worker_id"], [F.col("created_at").desc(), F.col("id")],
                        offset, limit)
    return (paged.join(totals, "worker_id")
            .select("worker_id", F.col("rank").cast("int"), "id", "shift_id", "image_url", "status",
                    "verification_note", "verified_at", "created_at", "shift",
                    F.col("total").cast("bigint")))


def pending_queue(screenshots: DataFrame, shifts: DataFrame, limit: int = 50,
                  offset: int = 0) -> DataFrame:
    """The verifiers' queue: Pending screenshots oldest first with the whole shift nested, and
    the number of Pending screenshots in all."""
    pending = screenshots.filter(F.col("status") == F.lit("Pending"))
    known = pending.join(shifts.select(F.col("id").alias("shift_id")), "shift_id", "left_semi")
    # The page is picked by the narrow rows; only its own shifts are fetched whole.
    page = global_page(known, [F.col("created_at"), F.col("id")], offset, limit)
    s = shifts.select(F.col("id").alias("shift_id"), F.struct(*shifts.columns).alias("shift"))
    return s.join(F.broadcast(page), "shift_id").select(
        "position", "id", "shift_id", "image_url", "status", "created_at", "shift",
        pending.agg(F.count(F.lit(1))).scalar().alias("total_pending"))


SHIFT_HISTORY_SQL = """
WITH j AS (
  SELECT s.*, sc.id AS screenshot_id, sc.status AS shot_status, sc.image_url AS screenshot_url
  FROM shifts s LEFT JOIN screenshots sc ON sc.shift_id = s.id
  WHERE s.shift_date BETWEEN DATE '2024-02-29' AND DATE '2024-04-29'),
r AS (SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY shift_date DESC,
                 created_at DESC, id DESC, screenshot_id DESC) AS rk FROM j),
t AS (SELECT worker_id, count(*) AS total FROM shifts GROUP BY worker_id)
SELECT r.worker_id, CAST(rk AS INTEGER) AS rank, id, platform, shift_date, hours_worked,
       gross_earned, platform_deductions, net_received, notes,
       coalesce(shot_status, 'None') AS screenshot_status, screenshot_url,
       CAST(t.total AS BIGINT) AS total
FROM r JOIN t USING (worker_id) WHERE rk <= 100
"""

SHIFT_HISTORY_FULL_SQL = """
WITH j AS (
  SELECT s.worker_id, s.id, s.platform, s.shift_date, s.net_received,
         coalesce(sc.status, 'None') AS screenshot_status, sc.image_url AS screenshot_url
  FROM shifts s LEFT JOIN screenshots sc ON sc.shift_id = s.id)
SELECT *, CAST(count(*) OVER (PARTITION BY worker_id) AS BIGINT) AS total FROM j
"""

WORKER_SCREENSHOTS_SQL = """
WITH j AS (
  SELECT s.worker_id, sc.id, sc.shift_id, sc.image_url, sc.status, sc.verification_note,
         sc.verified_at, sc.created_at,
         {'platform': s.platform, 'shift_date': s.shift_date, 'net_received': s.net_received} AS shift
  FROM screenshots sc JOIN shifts s ON s.id = sc.shift_id),
r AS (SELECT *, row_number() OVER (PARTITION BY worker_id ORDER BY created_at DESC, id) AS rk,
             count(*) OVER (PARTITION BY worker_id) AS total FROM j)
SELECT worker_id, CAST(rk AS INTEGER) AS rank, id, shift_id, image_url, status,
       verification_note, verified_at, created_at, shift, CAST(total AS BIGINT) AS total
FROM r WHERE rk <= 50
"""
