"""Earnings-anomaly rules, scored for every worker (or every posted payload) in one job.

Input is a frame of shifts with a grouping key (``worker_id`` for the shifts table, the request
id for posted payloads), a ``shift_id`` (may be null for payloads), the shift measures and an
input-order column list. Every rule aggregates per key with ``groupBy`` (partial, map-side
aggregation) and joins the small per-key result back where shift rows are needed, so a key that
holds a large share of all shifts is never buffered whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigspark.functions.common import round_half_even
from gigspark.session import checkpoint_root

ANOMALY_TYPE = ("STRUCT<type:STRING,severity:STRING,shift_id:STRING,shift_date:DATE,"
                "metric:MAP<STRING,DOUBLE>>")


def table_input(shifts: DataFrame) -> DataFrame:
    """Shifts table rows in the shape the rules take; input order is (created_at, id)."""
    return shifts.select("worker_id", F.col("id").alias("shift_id"), "platform", "shift_date",
                         "hours_worked", "gross_earned", "platform_deductions", "net_received",
                         F.struct("created_at", "id").alias("input_order"))


def _rate() -> Column:
    return F.when(F.col("gross_earned") > 0,
                  F.col("platform_deductions").cast("double")
                  / F.col("gross_earned").cast("double") * 100)


def _num(c: Column) -> Column:
    return F.regexp_replace(c.cast("string"), r"\.0$", "")


def key_stats(df: DataFrame, key: Sequence[str] = ("worker_id",)) -> DataFrame:
    """One pass per key: shift count, commission-rate count, mean and sample deviation, and the
    net and hours totals. Shared by the rules so the shifts are aggregated once."""
    return df.withColumn("rate", _rate()).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_all"), F.count("rate").alias("n_rates"),
        F.avg("rate").alias("mean"), F.stddev_samp("rate").alias("sd"),
        F.sum("net_received").alias("t_net"), F.sum("hours_worked").alias("t_hours"))


def unusual_deduction(df: DataFrame, key: Sequence[str] = ("worker_id",), min_shifts: int = 5,
                      sigmas: float = 2.0, min_points: float = 5.0,
                      carry: Sequence[str] = (), stats: DataFrame | None = None) -> DataFrame:
    """Shifts whose commission rate exceeds the key's mean by more than ``sigmas`` sample
    deviations and by more than ``min_points`` percentage points; the shift is part of its own
    baseline. Thresholds are tested on unrounded values. ``stats`` reuses ``key_stats``."""
    key = list(key)
    rated = df.withColumn("rate", _rate())
    stats = (stats if stats is not None else key_stats(df, key)).select(*key, "n_all", "n_rates", "mean", "sd")
    eligible = stats.filter((F.col("n_all") >= min_shifts) & (F.col("n_rates") >= 2)
                            & (F.col("sd") > 0))
    flagged = (rated.filter(F.col("rate").isNotNull()).join(eligible, key)
               .filter((F.col("rate") > F.col("mean") + sigmas * F.col("sd"))
                       & (F.col("rate") > F.col("mean") + min_points)))
    obs = round_half_even("rate", 1)
    avg = round_half_even("mean", 1)
    z = round_half_even((F.col("rate") - F.col("mean")) / F.col("sd"), 1)
    return flagged.select(
        *key, "shift_id", "shift_date", F.lit("high").alias("severity"),
        obs.alias("observed_commission_pct"), avg.alias("average_commission_pct"),
        z.alias("std_deviations_above_mean"),
        F.concat(F.lit("On "), F.col("shift_date").cast("string"), F.lit(", the deduction on "),
                 F.col("platform"), F.lit(" was "), obs.cast("string"),
                 F.lit("% of gross earnings against a usual "), avg.cast("string"),
                 F.lit("%, "), z.cast("string"),
                 F.lit(" standard deviations above the mean.")).alias("explanation"),
        *carry)


def income_drop(df: DataFrame, key: Sequence[str] = ("worker_id",), min_shifts: int = 10,
                min_weeks: int = 3, medium_drop: float = 0.30, high_drop: float = 0.50,
                currency: str = "Rs.") -> DataFrame:
    """Keys whose net in the latest ISO week with data fell below the mean of earlier weeks.

    Two aggregation levels: per (key, ISO week) and then per key; weeks without shifts do not
    exist. Thresholds are tested exactly on decimal sums by cross-multiplication.
    """
    key = list(key)
    weekly = (df.groupBy(*key, F.trunc("shift_date", "week").alias("week"))
              .agg(F.sum("net_received").alias("week_net"), F.count(F.lit(1)).alias("week_n")))
    per_key = weekly.groupBy(*key).agg(
        F.sum("week_n").alias("n_all"), F.count(F.lit(1)).alias("weeks"),
        F.sum("week_net").alias("total"), F.max("week").alias("recent_week_start"),
        F.max_by("week_net", "week").alias("recent"))
    earlier = F.col("total") - F.col("recent")
    k = F.col("weeks") - 1
    # hist = earlier / k ; drop = (hist - recent) / hist  >  t   <=>  (1 - t)·earlier > recent·k
    lo = int(round((1 - medium_drop) * 100))
    hi = int(round((1 - high_drop) * 100))
    flagged = per_key.filter((F.col("n_all") >= min_shifts) & (F.col("weeks") >= min_weeks)
                             & (earlier > 0) & (earlier * lo > F.col("recent") * k * 100))
    hist = earlier / k
    drop_pct = F.bround(((earlier - F.col("recent") * k) * 100 / earlier).cast("decimal(38,9)"), 0)
    recent_r = F.bround(F.col("recent").cast("decimal(38,9)"), 2).cast("decimal(20,2)")
    hist_r = F.bround(hist.cast("decimal(38,9)"), 2).cast("decimal(20,2)")
    return flagged.select(
        *key,
        F.when(earlier * hi > F.col("recent") * k * 100, "high").otherwise("medium").alias("severity"),
        "recent_week_start",
        recent_r.alias("recent_week_earnings"), hist_r.alias("historical_weekly_average"),
        drop_pct.cast("int").alias("drop_percentage"),
        F.concat(F.lit("Net earnings in the week of "), F.col("recent_week_start").cast("string"),
                 F.lit(f" ({currency} "), F.col("recent").cast("bigint").cast("string"),
                 F.lit(") fell "), drop_pct.cast("int").cast("string"),
                 F.lit(f"% below the average of earlier weeks ({currency} "),
                 hist.cast("bigint").cast("string"), F.lit(").")).alias("explanation"))


def hourly_rate_decline(df: DataFrame, key: Sequence[str] = ("worker_id",),
                        order: Sequence[str] = ("input_order",), min_shifts: int = 8,
                        recent_n: int = 3, min_drop: float = 0.15,
                        currency: str = "Rs.", stats: DataFrame | None = None) -> DataFrame:
    """Keys whose ratio-of-sums hourly rate over the last ``recent_n`` shifts (by shift date,
    ties by input order) fell more than ``min_drop`` below the rate of all earlier shifts.

    The last shifts are picked with a ``row_number() <= recent_n`` filter, which Spark plans as a
    per-key group limit before the shuffle; totals come from a plain ``groupBy``.
    """
    key = list(key)
    w = Window.partitionBy(*key).orderBy(F.col("shift_date").desc(),
                                         *[F.col(c).desc() for c in order])
    last = (df.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= recent_n)
            .groupBy(*key).agg(F.sum("net_received").alias("r_net"),
                               F.sum("hours_worked").alias("r_hours")))
    totals = (stats.select(*key, "n_all", "t_net", "t_hours") if stats is not None else
              df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_all"),
                                   F.sum("net_received").alias("t_net"),
                                   F.sum("hours_worked").alias("t_hours")))
    j = totals.filter(F.col("n_all") >= min_shifts).join(last, key)
    h_net = F.col("t_net") - F.col("r_net")
    h_hours = F.col("t_hours") - F.col("r_hours")
    hist = F.when(h_hours > 0, h_net / h_hours).otherwise(F.lit(0))
    rec = F.when(F.col("r_hours") > 0, F.col("r_net") / F.col("r_hours")).otherwise(F.lit(0))
    keep = int(round((1 - min_drop) * 100))
    # drop > min_drop  <=>  rec < (1 - min_drop)·hist, cross-multiplied on exact decimals.
    declined = F.when(F.col("r_hours") > 0,
                      F.col("r_net") * h_hours * 100 < h_net * F.col("r_hours") * keep).otherwise(True)
    flagged = j.filter((h_hours > 0) & (h_net > 0) & declined)
    drop_pct = F.bround(((hist - rec) * 100 / hist).cast("decimal(38,9)"), 0)
    return flagged.select(
        *key, F.lit("medium").alias("severity"),
        F.bround(rec.cast("decimal(38,9)"), 2).cast("decimal(20,2)").alias("recent_hourly_rate"),
        F.bround(hist.cast("decimal(38,9)"), 2).cast("decimal(20,2)").alias("historical_hourly_rate"),
        drop_pct.cast("int").alias("drop_percentage"),
        F.concat(F.lit(f"The hourly rate fell from {currency} "), hist.cast("bigint").cast("string"),
                 F.lit(f"/hr over earlier shifts to {currency} "), rec.cast("bigint").cast("string"),
                 F.lit(f"/hr over the last {recent_n} shifts ("), drop_pct.cast("int").cast("string"),
                 F.lit("% drop).")).alias("explanation"))


def _metric(*pairs: tuple[str, Column]) -> Column:
    args = []
    for name, c in pairs:
        args += [F.lit(name), c.cast("double")]
    return F.create_map(*args)


def anomaly_findings(df: DataFrame, key: Sequence[str] = ("worker_id",),
                     order: Sequence[str] = ("input_order",), stats: DataFrame | None = None) -> DataFrame:
    """All findings of the three rules as (key, sort keys, anomaly struct) rows."""
    key = list(key)
    n1 = unusual_deduction(df, key, carry=order, stats=stats)
    n1 = n1.select(*key, F.lit(1).alias("rule"), F.struct(*[F.col(c) for c in order]).alias("pos"),
                   F.struct(F.lit("unusual_deduction").alias("type"), "severity", "shift_id",
                            "shift_date",
                            _metric(("observed_commission_pct", F.col("observed_commission_pct")),
                                    ("average_commission_pct", F.col("average_commission_pct")),
                                    ("std_deviations_above_mean", F.col("std_deviations_above_mean")))
                            .alias("metric")).alias("anomaly"))
    pos_type = n1.schema["pos"].dataType
    null_pos = F.lit(None).cast(pos_type)
    n2 = income_drop(df, key).select(
        *key, F.lit(2).alias("rule"), null_pos.alias("pos"),
        F.struct(F.lit("income_drop").alias("type"), "severity",
                 F.lit(None).cast("string").alias("shift_id"),
                 F.lit(None).cast("date").alias("shift_date"),
                 _metric(("recent_week_earnings", F.col("recent_week_earnings")),
                         ("historical_weekly_average", F.col("historical_weekly_average")),
                         ("drop_percentage", F.col("drop_percentage"))).alias("metric")).alias("anomaly"))
    n3 = hourly_rate_decline(df, key, order, stats=stats).select(
        *key, F.lit(3).alias("rule"), null_pos.alias("pos"),
        F.struct(F.lit("hourly_rate_decline").alias("type"), "severity",
                 F.lit(None).cast("string").alias("shift_id"),
                 F.lit(None).cast("date").alias("shift_date"),
                 _metric(("recent_hourly_rate", F.col("recent_hourly_rate")),
                         ("historical_hourly_rate", F.col("historical_hourly_rate")),
                         ("drop_percentage", F.col("drop_percentage"))).alias("metric")).alias("anomaly"))
    return n1.unionByName(n2).unionByName(n3)


def summary_text(total: Column, found: Column) -> Column:
    return F.when(found == 0, F.concat(F.lit("Analyzed "), total.cast("string"),
                                       F.lit(" shifts. No unusual patterns detected. Earnings look normal."))
                  ).otherwise(F.concat(F.lit("Analyzed "), total.cast("string"), F.lit(" shifts and found "),
                                       found.cast("string"),
                                       F.lit(" anomaly. Review the details below.")))


def anomaly_report(df: DataFrame, key: Sequence[str] = ("worker_id",),
                   order: Sequence[str] = ("input_order",)) -> DataFrame:
    """One report per key, clean keys included: the findings of the three rules in rule order
    (unusual deductions in input order), their count and a summary sentence."""
    key = list(key)
    # Per-key statistics feed the shift counts and two rules; materialised once (one row per
    # key) so each column subset does not re-aggregate the shifts.
    checkpoint_root(df.sparkSession)
    stats = key_stats(df, key).checkpoint(eager=True)
    counts = stats.select(*key, F.col("n_all").alias("total_shifts_analyzed"))
    found = (anomaly_findings(df, key, order, stats)
             .groupBy(*key)
             .agg(F.collect_list(F.struct("rule", "pos", "anomaly")).alias("items")))
    ordered = F.transform(
        F.array_sort("items", lambda a, b: F.when(a.rule < b.rule, -1).when(a.rule > b.rule, 1)
                     .when(a.pos < b.pos, -1).when(a.pos > b.pos, 1).otherwise(0)),
        lambda x: x.anomaly)
    empty = F.array().cast(f"ARRAY<{ANOMALY_TYPE}>")
    anomalies = F.coalesce(ordered, empty)
    return (counts.join(found, key, "left")
            .select(*key, F.col("total_shifts_analyzed").cast("bigint"),
                    F.size(anomalies).cast("int").alias("anomalies_found"),
                    anomalies.alias("anomalies"),
                    summary_text(F.col("total_shifts_analyzed"), F.size(anomalies)).alias("summary")))


def closing_report(added: DataFrame, shifts: DataFrame) -> DataFrame:
    """Per worker with new shifts: how many came by form and by CSV file, and how all their shifts, old
    and new, now stand. ``added`` has worker_id, net_received and ``source`` ('form' or 'csv'); ``shifts``
    is the table with these rows in it."""
    new = added.groupBy("worker_id").agg(
        F.count_if(F.col("source") == "form").alias("form_shifts"), F.count_if(F.col("source") == "csv").alias("csv_shifts"),
        F.sum("net_received").cast("decimal(20,2)").alias("new_net"))
    own = shifts.join(new.select("worker_id"), "worker_id", "left_semi")
    stand = own.groupBy("worker_id").agg(F.count(F.lit(1)).alias("shifts_count"),
                                         F.sum("net_received").cast("decimal(20,2)").alias("net_total"))
    flagged = unusual_deduction(table_input(own)).groupBy("worker_id").agg(F.count(F.lit(1)).alias("flagged"))
    return (new.join(stand, "worker_id").join(flagged, "worker_id", "left")
            .select("worker_id", "form_shifts", "csv_shifts", "new_net", "shifts_count", "net_total",
                    F.coalesce("flagged", F.lit(0)).cast("bigint").alias("unusual_deductions")))


def findings_by_platform(df: DataFrame, recent_n: int = 3) -> DataFrame:
    """How many findings of each rule rest on shifts of a platform and month. A finding counts once per
    platform and month among its shifts: the flagged one, those of the recent week, or the last three."""
    place = ["platform", F.date_format("shift_date", "yyyy-MM").alias("month")]
    flagged = unusual_deduction(df, carry=["platform"]).select(F.lit("unusual_deduction").alias("rule"), *place)
    week = F.trunc("shift_date", "week").alias("recent_week_start")
    fell = (df.select("worker_id", week, *place)
            .join(income_drop(df).select("worker_id", "recent_week_start"), ["worker_id", "recent_week_start"], "left_semi")
            .select("worker_id", F.lit("income_drop").alias("rule"), "platform", "month").distinct())
    last = Window.partitionBy("worker_id").orderBy(F.desc("shift_date"), F.desc("input_order"))
    declined = (df.withColumn("rn", F.row_number().over(last)).filter(F.col("rn") <= recent_n)
                .join(hourly_rate_decline(df).select("worker_id"), "worker_id", "left_semi")
                .select("worker_id", F.lit("hourly_rate_decline").alias("rule"), *place).distinct())
    rules = ("unusual_deduction", "income_drop", "hourly_rate_decline")
    return (flagged.unionByName(fell.drop("worker_id")).unionByName(declined.drop("worker_id"))
            .groupBy("platform", "month").agg(*[F.count_if(F.col("rule") == r).alias(r) for r in rules]))



# Reference SQL (DuckDB dialect) for the three rules over the shifts table.

UNUSUAL_DEDUCTION_SQL = """
WITH r AS (
  SELECT worker_id, id, platform, shift_date,
         CASE WHEN gross_earned > 0 THEN CAST(platform_deductions AS DOUBLE)
                                         / CAST(gross_earned AS DOUBLE) * 100 END AS rate
  FROM shifts),
st AS (SELECT worker_id, count(*) AS n_all, count(rate) AS n_rates, avg(rate) AS m,
              stddev_samp(rate) AS s FROM r GROUP BY worker_id),
f AS (
  SELECT r.worker_id, r.id AS shift_id, r.shift_date, r.platform,
         CAST(round_even(CAST(rate AS DECIMAL(38,9)), 1) AS DOUBLE) AS obs,
         CAST(round_even(CAST(m AS DECIMAL(38,9)), 1) AS DOUBLE) AS av,
         CAST(round_even(CAST((rate - m) / s AS DECIMAL(38,9)), 1) AS DOUBLE) AS z
  FROM r JOIN st USING (worker_id)
  WHERE n_all >= 5 AND n_rates >= 2 AND s > 0 AND rate > m + 2 * s AND rate > m + 5)
SELECT worker_id, shift_id, shift_date, 'high' AS severity, obs AS observed_commission_pct,
       av AS average_commission_pct, z AS std_deviations_above_mean,
       'On ' || CAST(shift_date AS VARCHAR) || ', the deduction on ' || platform || ' was '
         || CAST(obs AS VARCHAR) || '% of gross earnings against a usual ' || CAST(av AS VARCHAR)
         || '%, ' || CAST(z AS VARCHAR) || ' standard deviations above the mean.' AS explanation
FROM f
"""

INCOME_DROP_SQL = """
WITH w AS (SELECT worker_id, CAST(date_trunc('week', shift_date) AS DATE) AS wk,
                  sum(net_received) AS wn, count(*) AS c FROM shifts GROUP BY 1, 2),
p AS (SELECT worker_id, sum(c) AS n_all, count(*) AS weeks, sum(wn) AS total,
             max(wk) AS recent_week_start, arg_max(wn, wk) AS recent FROM w GROUP BY 1),
f AS (SELECT *, total - recent AS earlier, weeks - 1 AS k FROM p
      WHERE n_all >= 10 AND weeks >= 3 AND total - recent > 0
        AND (total - recent) * 70 > recent * (weeks - 1) * 100),
g AS (SELECT *, CAST(round_even(CAST((earlier - recent * k) * 100 / earlier AS DECIMAL(38,9)), 0)
                     AS INTEGER) AS dp,
             CAST(earlier AS DOUBLE) / k AS hist FROM f)
SELECT worker_id,
       CASE WHEN earlier * 50 > recent * k * 100 THEN 'high' ELSE 'medium' END AS severity,
       recent_week_start,
       CAST(recent AS DECIMAL(20,2)) AS recent_week_earnings,
       CAST(round_even(CAST(hist AS DECIMAL(38,9)), 2) AS DECIMAL(20,2)) AS historical_weekly_average,
       dp AS drop_percentage,
       'Net earnings in the week of ' || CAST(recent_week_start AS VARCHAR) || ' (Rs. '
         || CAST(CAST(trunc(recent) AS BIGINT) AS VARCHAR) || ') fell ' || CAST(dp AS VARCHAR)
         || '% below the average of earlier weeks (Rs. '
         || CAST(CAST(trunc(hist) AS BIGINT) AS VARCHAR) || ').' AS explanation
FROM g
"""

HOURLY_RATE_DECLINE_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY worker_id
                                       ORDER BY shift_date DESC, created_at DESC, id DESC) AS rn
           FROM shifts),
a AS (SELECT worker_id, count(*) AS n_all,
             sum(CASE WHEN rn <= 3 THEN net_received ELSE 0 END) AS r_net,
             sum(CASE WHEN rn <= 3 THEN hours_worked ELSE 0 END) AS r_hours,
             sum(CASE WHEN rn > 3 THEN net_received ELSE 0 END) AS h_net,
             sum(CASE WHEN rn > 3 THEN hours_worked ELSE 0 END) AS h_hours
      FROM o GROUP BY worker_id),
f AS (SELECT *, CAST(h_net AS DOUBLE) / CAST(h_hours AS DOUBLE) AS hist,
             CASE WHEN r_hours > 0 THEN CAST(r_net AS DOUBLE) / CAST(r_hours AS DOUBLE) ELSE 0 END AS rec
      FROM a
      WHERE n_all >= 8 AND h_hours > 0 AND h_net > 0
        AND (r_hours <= 0 OR r_net * h_hours * 100 < h_net * r_hours * 85)),
g AS (SELECT *, CAST(round_even(CAST((hist - rec) * 100 / hist AS DECIMAL(38,9)), 0) AS INTEGER) AS dp
      FROM f)
SELECT worker_id, 'medium' AS severity,
       CAST(round_even(CAST(rec AS DECIMAL(38,9)), 2) AS DECIMAL(20,2)) AS recent_hourly_rate,
       CAST(round_even(CAST(hist AS DECIMAL(38,9)), 2) AS DECIMAL(20,2)) AS historical_hourly_rate,
       dp AS drop_percentage,
       'The hourly rate fell from Rs. ' || CAST(CAST(trunc(hist) AS BIGINT) AS VARCHAR)
         || '/hr over earlier shifts to Rs. ' || CAST(CAST(trunc(rec) AS BIGINT) AS VARCHAR)
         || '/hr over the last 3 shifts (' || CAST(dp AS VARCHAR) || '% drop).' AS explanation
FROM g
"""
