"""Privacy-thresholded market statistics over shifts, users and complaints.

Each report answers for every zone or platform in one job. Shifts are pre-aggregated per worker
(map-side) before they meet ``users``, so a worker with a very large share of all shifts adds one
row per key to the join instead of all of their shifts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigspark.functions.common import (clamp_days, python_date, python_ts, round_half_up,
                                       since_date)
from gigspark.functions.quantiles import exact_median
from gigspark.session import checkpoint_root

NOT_ENOUGH_DATA = "Not enough data in this zone for a reliable median"


def _hourly_rate() -> Column:
    return F.try_divide(F.col("net_received").cast("double"), F.col("hours_worked").cast("double"))


def _zones(users: DataFrame) -> DataFrame:
    return (users.select(F.col("id").alias("worker_id"), "city_zone")
            .filter(F.col("city_zone").isNotNull()))


def _window_shifts(shifts: DataFrame, as_of, days: int) -> DataFrame:
    # A date literal bound: pushed down to the Parquet scan as a row-group filter.
    return shifts.filter(F.col("shift_date") > F.lit(since_date(as_of, days)))


def city_median(shifts: DataFrame, users: DataFrame, as_of=None, city_zone: str | None = None,
                min_workers: int = 5, days: int = 60) -> DataFrame:
    """Exact interpolated median of per-shift hourly pay per zone over the last ``days`` days.

    ``sample_size`` counts distinct workers; below ``min_workers`` the median is withheld and a
    note is set. Shifts are first counted per (worker, rate) so the join with users sees one row
    per distinct worker rate; the median is found by a two-pass bin search
    (``functions.quantiles.exact_median``), so no zone's rates are gathered in one task.
    """
    per_worker_rate = (_window_shifts(shifts, as_of, days)
                       .select("worker_id", _hourly_rate().alias("rate"))
                       .groupBy("worker_id", "rate").agg(F.count(F.lit(1)).alias("n")))
    zones = _zones(users)
    if city_zone is not None:
        zones = zones.filter(F.col("city_zone") == F.lit(city_zone))
    joined = per_worker_rate.join(zones, "worker_id")
    workers = joined.groupBy("city_zone").agg(F.count_distinct("worker_id").alias("sample_size"))
    medians = exact_median(joined, ["city_zone"], "rate", weight="n").select("city_zone", "median")
    by_zone = workers.join(medians, "city_zone", "left")
    if city_zone is not None:
        spark = shifts.sparkSession
        wanted = spark.createDataFrame([(city_zone,)], "city_zone string")
        by_zone = wanted.join(by_zone, "city_zone", "left")
    size = F.coalesce(F.col("sample_size"), F.lit(0)).cast("bigint")
    enough = size >= min_workers
    return by_zone.select(
        "city_zone",
        F.when(enough, round_half_up("median", 2)).alias("median_hourly_rate"),
        size.alias("sample_size"),
        F.lit(f"last {days} days").alias("period"),
        F.when(~enough, F.lit(NOT_ENOUGH_DATA)).alias("note"))


def city_median_approx(shifts: DataFrame, users: DataFrame, as_of=None, min_workers: int = 5,
                       days: int = 60, accuracy: int = 10000) -> DataFrame:
    """Approximate median per zone with a mergeable quantile sketch (constant memory per zone).

    ``accuracy`` bounds the rank error at 1 / accuracy of the zone's shift count. The worker
    count stays exact, so suppression equals ``city_median``'s.
    """
    joined = (_window_shifts(shifts, as_of, days)
              .select("worker_id", _hourly_rate().alias("rate"))
              .join(_zones(users), "worker_id"))
    by_zone = joined.groupBy("city_zone").agg(
        F.percentile_approx("rate", 0.5, accuracy).alias("median"),
        F.count_distinct("worker_id").alias("sample_size"))
    enough = F.col("sample_size") >= min_workers
    return by_zone.select(
        "city_zone",
        F.when(enough, F.col("median").cast("double")).alias("median_hourly_rate"),
        F.col("sample_size").cast("bigint"),
        F.when(~enough, F.lit(NOT_ENOUGH_DATA)).alias("note"))


def commission_rate() -> Column:
    """Per-shift commission percentage; null where gross is not positive."""
    return F.when(F.col("gross_earned") > 0,
                  F.col("platform_deductions").cast("double")
                  / F.col("gross_earned").cast("double") * 100)


def commission_trends(shifts: DataFrame, as_of=None, platform: str | None = None,
                      days=30) -> DataFrame:
    """Daily mean of per-shift commission rates per platform; empty days are absent."""
    n = clamp_days(days, 30, 90)
    s = _window_shifts(shifts, as_of, n)
    if platform is not None:
        s = s.filter(F.col("platform") == F.lit(platform))
    return (s.groupBy("platform", "shift_date")
            .agg(F.avg(commission_rate()).alias("rate"), F.count(F.lit(1)).alias("shift_count"))
            .select("platform", F.col("shift_date").alias("date"),
                    round_half_up("rate", 2).alias("avg_commission_rate"),
                    F.col("shift_count").cast("bigint")))


def zone_distribution(shifts: DataFrame, users: DataFrame, as_of=None, days=30,
                      min_workers: int = 3) -> DataFrame:
    """Mean hourly rate and mean net per shift per zone; zones under ``min_workers`` are dropped."""
    n = clamp_days(days, 30, 365)
    per_worker = (_window_shifts(shifts, as_of, n).groupBy("worker_id")
                  .agg(F.sum(_hourly_rate()).alias("rate_sum"),
                       F.sum("net_received").alias("net_sum"),
                       F.count(F.lit(1)).alias("shifts")))
    by_zone = (per_worker.join(_zones(users), "worker_id").groupBy("city_zone")
               .agg(F.sum("rate_sum").alias("rate_sum"), F.sum("net_sum").alias("net_sum"),
                    F.sum("shifts").alias("shift_count"),
                    F.count(F.lit(1)).alias("worker_count")))
    return (by_zone.filter(F.col("worker_count") >= min_workers)
            .select("city_zone",
                    round_half_up(F.col("rate_sum") / F.col("shift_count"), 2).alias("avg_hourly_rate"),
                    round_half_up(F.col("net_sum") / F.col("shift_count"), 2).alias("avg_shift_income"),
                    F.col("worker_count").cast("bigint"), F.col("shift_count").cast("bigint"))
            .orderBy(F.col("rate_sum") / F.col("shift_count"), "city_zone"))


def vulnerability_flags(shifts: DataFrame, users: DataFrame, as_of=None, threshold_pct: int = 20,
                        salt: str | None = None) -> DataFrame:
    """Workers whose net this calendar month is more than ``threshold_pct``% below last month's.

    One scan with two conditional sums per worker; exact decimal sums are compared by
    cross-multiplication. ``pseudo_id`` is the hex MD5 of the worker id (prefixed by ``salt``
    when one is given).
    """
    today = python_date(as_of)
    cur_start = today.replace(day=1)
    prev_start = (cur_start.replace(year=cur_start.year - 1, month=12) if cur_start.month == 1
                  else cur_start.replace(month=cur_start.month - 1))
    in_cur = F.col("shift_date") >= F.lit(cur_start)
    totals = (shifts.filter(F.col("shift_date") >= F.lit(prev_start)).groupBy("worker_id")
              .agg(F.sum(F.when(~in_cur, F.col("net_received")).otherwise(F.lit(0))).alias("prev"),
                   F.sum(F.when(in_cur, F.col("net_received")).otherwise(F.lit(0))).alias("cur")))
    keep = 100 - threshold_pct
    flagged = totals.filter((F.col("prev") > 0) & (F.col("cur") * 100 < F.col("prev") * keep))
    people = users.select(F.col("id").alias("worker_id"), "city_zone")
    pid_src = F.col("worker_id") if salt is None else F.concat(F.lit(salt), F.col("worker_id"))
    drop = (F.col("prev") - F.col("cur")) * 100 / F.col("prev")
    return (flagged.join(people, "worker_id")
            .select(F.md5(pid_src).alias("pseudo_id"), "city_zone",
                    F.col("prev").cast("decimal(20,2)").alias("previous_month_total"),
                    F.col("cur").cast("decimal(20,2)").alias("current_month_total"),
                    round_half_up(drop, 1, 6).alias("drop_percentage"))
            .orderBy(F.col("drop_percentage").desc(), "pseudo_id"))


def top_complaints(grievances: DataFrame, as_of=None, days=7, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (category, platform) pairs filed after ``as_of - days``."""
    n = clamp_days(days, 7, 90)
    since = python_ts(as_of) - dt.timedelta(days=n)
    counts = (grievances.filter(F.col("created_at") > F.lit(since))
              .groupBy("category", "platform").agg(F.count(F.lit(1)).alias("complaint_count")))
    return (counts.orderBy(F.col("complaint_count").desc(), "category", "platform").limit(k)
            .select("category", "platform", F.col("complaint_count").cast("bigint")))


def platforms(shifts: DataFrame) -> DataFrame:
    """Distinct platform names as stored, ascending."""
    return (shifts.select("platform").filter(F.col("platform").isNotNull()).distinct()
            .orderBy("platform"))


def anonymized_shifts(shifts: DataFrame, users: DataFrame) -> DataFrame:
    """Shift measures with the worker's zone and no identifier; duplicates and null zones kept."""
    people = users.select(F.col("id").alias("worker_id"), "city_zone")
    return (shifts.join(people, "worker_id")
            .select("city_zone", "platform", "shift_date", "hours_worked", "gross_earned",
                    "platform_deductions", "net_received"))



def _plain(c: str) -> Column:
    """Lower-cased, trimmed, with inner white space as one blank."""
    spaced = F.regexp_replace(F.col(c), r"(?U)\s+", " ")
    return F.lower(F.trim(spaced))


def platform_scorecard(shifts: DataFrame, grievances: DataFrame) -> DataFrame:
    """Commission, hourly pay and complaints per platform and month, with the commission of the month
    before, so that fee rises show beside the complaints that follow them."""
    checkpoint_root(shifts.sparkSession)
    key = ["platform", "first_day"]
    gross, hours = F.col("gross_earned").cast("double"), F.col("hours_worked").cast("double")
    pay = (shifts.withColumn("platform", _plain("platform")).withColumn("first_day", F.trunc("shift_date", "month"))
           .groupBy(*key).agg(
               F.count("*").alias("shifts_count"), F.count_distinct("worker_id").alias("worker_count"),
               F.avg(F.when(gross > 0, F.col("platform_deductions").cast("double") / gross * 100)).alias("commission_pct"),
               F.avg(F.when(hours > 0, F.col("net_received").cast("double") / hours)).alias("hourly_rate")).checkpoint())
    complaints = (grievances.select(_plain("platform").alias("platform"), F.trunc("created_at", "month").alias("first_day"))
                  .groupBy(*key).agg(F.count("*").alias("complaint_count")))
    prior = pay.select("platform", F.add_months("first_day", 1).alias("first_day"),
                       F.col("commission_pct").alias("prior_commission_pct"))
    rows = (pay.unionByName(complaints, allowMissingColumns=True).unionByName(prior, allowMissingColumns=True)
            .groupBy(*key).agg(*[F.max(c).alias(c) for c in (
                "shifts_count", "worker_count", "commission_pct", "prior_commission_pct", "hourly_rate", "complaint_count")])
            .filter("shifts_count IS NOT NULL OR complaint_count IS NOT NULL")
            .fillna(0, ["shifts_count", "worker_count", "complaint_count"]))
    return rows.select("platform", F.date_format("first_day", "yyyy-MM").alias("month"), "shifts_count", "worker_count",
                       "commission_pct", "prior_commission_pct", "hourly_rate", "complaint_count",
                       F.when(F.col("shifts_count") > 0, F.col("complaint_count") / F.col("shifts_count") * 1000)
                       .alias("complaints_per_1000_shifts"))


# Reference SQL (DuckDB dialect) for the reports above at the snapshot instant
# 2024-04-29 12:00:00 UTC with default parameters; tables are views under their own names.

CITY_MEDIAN_SQL = """
WITH s AS (
  SELECT s.worker_id, u.city_zone,
         CAST(s.net_received AS DOUBLE) / CAST(s.hours_worked AS DOUBLE) AS rate
  FROM shifts s JOIN users u ON s.worker_id = u.id
  WHERE s.shift_date > DATE '2024-04-29' - 60 AND u.city_zone IS NOT NULL),
z AS (SELECT city_zone, quantile_cont(rate, 0.5) AS med, count(DISTINCT worker_id) AS n
      FROM s GROUP BY city_zone)
SELECT city_zone,
       CASE WHEN n >= 5 THEN CAST(ROUND(CAST(med AS DECIMAL(38,9)), 2) AS DECIMAL(12,2)) END
         AS median_hourly_rate,
       CAST(n AS BIGINT) AS sample_size, 'last 60 days' AS period,
       CASE WHEN n < 5 THEN 'Not enough data in this zone for a reliable median' END AS note
FROM z
"""

COMMISSION_TRENDS_SQL = """
SELECT platform, shift_date AS date,
       CAST(ROUND(CAST(avg(CASE WHEN gross_earned > 0 THEN CAST(platform_deductions AS DOUBLE)
                                  / CAST(gross_earned AS DOUBLE) * 100 END) AS DECIMAL(38,9)), 2)
            AS DECIMAL(12,2)) AS avg_commission_rate,
       CAST(count(*) AS BIGINT) AS shift_count
FROM shifts WHERE shift_date > DATE '2024-04-29' - 30
GROUP BY platform, shift_date
"""

ZONE_DISTRIBUTION_SQL = """
SELECT u.city_zone,
       CAST(ROUND(CAST(avg(CAST(s.net_received AS DOUBLE) / CAST(s.hours_worked AS DOUBLE))
                       AS DECIMAL(38,9)), 2) AS DECIMAL(12,2)) AS avg_hourly_rate,
       CAST(ROUND(CAST(avg(s.net_received) AS DECIMAL(38,9)), 2) AS DECIMAL(12,2)) AS avg_shift_income,
       CAST(count(DISTINCT s.worker_id) AS BIGINT) AS worker_count,
       CAST(count(*) AS BIGINT) AS shift_count
FROM shifts s JOIN users u ON s.worker_id = u.id
WHERE s.shift_date > DATE '2024-04-29' - 30 AND u.city_zone IS NOT NULL
GROUP BY u.city_zone HAVING count(DISTINCT s.worker_id) >= 3
"""

VULNERABILITY_FLAGS_SQL = """
WITH t AS (
  SELECT worker_id,
         sum(CASE WHEN shift_date < DATE '2024-04-01' THEN net_received ELSE 0 END) AS prev,
         sum(CASE WHEN shift_date >= DATE '2024-04-01' THEN net_received ELSE 0 END) AS cur
  FROM shifts WHERE shift_date >= DATE '2024-03-01' GROUP BY worker_id)
SELECT md5(t.worker_id) AS pseudo_id, u.city_zone,
       CAST(prev AS DECIMAL(20,2)) AS previous_month_total,
       CAST(cur AS DECIMAL(20,2)) AS current_month_total,
       CAST(ROUND(CAST((prev - cur) * 100 AS DECIMAL(38,6)) / CAST(prev AS DECIMAL(38,6)), 1)
            AS DECIMAL(6,1)) AS drop_percentage
FROM t JOIN users u ON t.worker_id = u.id
WHERE prev > 0 AND cur * 100 < prev * 80
"""

TOP_COMPLAINTS_SQL = """
SELECT category, platform, CAST(count(*) AS BIGINT) AS complaint_count
FROM grievances
WHERE created_at > TIMESTAMPTZ '2024-04-29 12:00:00+00' - INTERVAL 7 DAY
GROUP BY category, platform
ORDER BY complaint_count DESC, category, platform
LIMIT 10
"""

PLATFORMS_SQL = """
SELECT DISTINCT platform FROM shifts WHERE platform IS NOT NULL ORDER BY platform
"""

ANONYMIZED_SHIFTS_SQL = """
SELECT u.city_zone, s.platform, s.shift_date, s.hours_worked, s.gross_earned,
       s.platform_deductions, s.net_received
FROM shifts s JOIN users u ON s.worker_id = u.id
"""
