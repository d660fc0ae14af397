"""Reports that set one worker's pay beside that of others: for the worker, for advocates who judge a
complaint, for verifiers, and as open data that hides the single worker.

Shifts are added up per worker, platform and day first, so a worker with very many shifts is a few rows
from then on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigspark.functions.common import compared_text, round_half_up, since_date
from gigspark.functions.quantiles import exact_median
from gigspark.operators.certificates import repeated_shifts
from gigspark.operators.market import commission_rate
from gigspark.session import checkpoint_root


def hourly_pay() -> Column:
    return F.col("net_received").cast("double") / F.col("hours_worked").cast("double")


def suspect_shifts(shifts: DataFrame, screenshots: DataFrame, day_hours: int = 24) -> DataFrame:
    """Shifts that look wrong, with all ``reasons``: a 'repeat' of an earlier entry, an 'impossible day' of
    more than ``day_hours`` hours without repeats, or 'flagged evidence'."""
    repeats = repeated_shifts(shifts).select(F.col("shift_id").alias("id"), F.lit(True).alias("repeat"))
    flagged = (screenshots.filter(F.col("status") == "Flagged")
               .select(F.col("shift_id").alias("id"), F.lit(True).alias("flagged")).distinct())
    marked = shifts.join(repeats, "id", "left")
    long_days = (marked.filter("repeat is null").groupBy("worker_id", "shift_date")
                 .agg(F.sum("hours_worked").alias("hours")).filter(F.col("hours") > day_hours)
                 .select("worker_id", "shift_date", F.lit(True).alias("long_day")))
    reasons = F.array_compact(F.array(
        F.when(F.col("repeat"), "repeat"), F.when(F.col("long_day") & F.col("repeat").isNull(), "impossible day"),
        F.when(F.col("flagged"), "flagged evidence")))
    return (marked.join(long_days, ["worker_id", "shift_date"], "left").join(flagged, "id", "left")
            .select(F.col("id").alias("shift_id"), "worker_id", "shift_date", "net_received", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def complaint_evidence(grievances: DataFrame, shifts: DataFrame, screenshots: DataFrame, days: int = 30) -> DataFrame:
    """Per complaint, its author's shifts on that platform in the ``days`` days up to it, and the mean
    commission that all other workers paid there in the same days."""
    confirmed = (screenshots.filter(F.col("status") == "Confirmed")
                 .select(F.col("shift_id").alias("id"), F.lit(1).alias("confirmed")).distinct())
    short = F.col("gross_earned") - F.col("platform_deductions") - F.col("net_received")
    place = compared_text(F.col("platform")).alias("place")
    daily = shifts.join(confirmed, "id", "left").groupBy("worker_id", place, F.col("shift_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("confirmed").alias("confirmed"), F.sum("net_received").alias("net"),
        F.sum(F.greatest(short, F.lit(0))).alias("short"), F.sum(commission_rate()).alias("rates"),
        F.count(commission_rate()).alias("n_rates"))
    checkpoint_root(shifts.sparkSession)
    daily = daily.checkpoint()
    filed = grievances.select(F.col("id").alias("grievance_id"), "worker_id", place, F.to_date("created_at").alias("date"))

    def window(asked: DataFrame, keys: list[str], found: DataFrame) -> DataFrame:
        """Sums over the days up to each distinct date, in one pass over the days of each key."""
        sums = [c for c in found.columns if c not in [*keys, "day"]]
        dates = asked.select(*keys, F.col("date").alias("day")).distinct().withColumn("asked", F.lit(True))
        days_before = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days, Window.currentRow)
        return (found.unionByName(dates, allowMissingColumns=True).dropna(subset=[*keys, "day"])
                .select(*keys, F.col("day").alias("date"), "asked", *[F.sum(c).over(days_before).alias(c) for c in sums])
                .filter("asked").drop("asked"))

    everyone = daily.groupBy("place", "day").agg(
        F.sum("rates").alias("all_rates"), F.sum("n_rates").alias("n_all_rates"))
    own, everyone = window(filed, ["worker_id", "place"], daily), window(filed, ["place"], everyone)
    others = F.col("n_all_rates") - F.coalesce("n_rates", F.lit(0))
    zero = F.lit(0)
    return (filed.join(own, ["worker_id", "place", "date"], "left").join(everyone, ["place", "date"], "left")
            .select("grievance_id", F.coalesce("n", zero).cast("bigint").alias("shifts_count"),
                    F.coalesce("confirmed", zero).cast("bigint").alias("confirmed_count"),
                    F.coalesce("net", zero).cast("decimal(20,2)").alias("net_total"),
                    F.coalesce("short", zero).cast("decimal(20,2)").alias("shortfall"),
                    F.when(F.col("n_rates") > 0, F.col("rates") / F.col("n_rates")).alias("commission_pct"),
                    F.when(others > 0, (F.col("all_rates") - F.coalesce("rates", zero)) / others)
                    .alias("others_commission_pct")))


def worker_pay_standing(shifts: DataFrame, users: DataFrame, as_of=None, days: int = 60, min_workers: int = 5) -> DataFrame:
    """Every worker's median hourly pay of the last ``days`` days beside that of their zone, and the share
    of the zone's other workers who earn less. Zones with under ``min_workers`` workers show neither."""
    zones = users.select(F.col("id").alias("worker_id"), "city_zone").filter("city_zone is not null")
    rates = (shifts.filter((F.col("shift_date") > F.lit(since_date(as_of, days))) & (F.col("hours_worked") > 0))
             .groupBy("worker_id", hourly_pay().alias("rate")).agg(F.count(F.lit(1)).alias("n")).join(zones, "worker_id"))
    checkpoint_root(shifts.sparkSession)
    rates = rates.checkpoint()
    own = exact_median(rates, ["city_zone", "worker_id"], "rate", weight="n").select(
        "city_zone", "worker_id", F.col("n").cast("bigint").alias("shifts_count"),
        round_half_up("median", 2).alias("own_rate")).checkpoint()
    # A zone has few distinct rates in cents, however many workers.
    levels = own.groupBy("city_zone", "own_rate").agg(F.count(F.lit(1)).alias("here"))
    zone = Window.partitionBy("city_zone")
    upward = zone.orderBy("own_rate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = levels.select("city_zone", "own_rate", (F.sum("here").over(upward) - F.col("here")).alias("lower"),
                           F.sum("here").over(zone).alias("zone_workers"))
    medians = exact_median(rates, ["city_zone"], "rate", weight="n").select(
        "city_zone", round_half_up("median", 2).alias("zone_rate"))
    enough = F.col("zone_workers") >= min_workers
    return (own.join(levels, ["city_zone", "own_rate"]).join(medians, "city_zone")
            .select("worker_id", "city_zone", "shifts_count", "own_rate", "zone_workers",
                    F.when(enough, F.col("zone_rate")).alias("zone_rate"),
                    F.when(enough, F.try_divide(F.col("lower") * 100.0, F.col("zone_workers") - 1)).alias("lower_paid_pct")))


def open_pay_data(shifts: DataFrame, users: DataFrame, min_workers: int = 5) -> DataFrame:
    """Pay and commission by zone, platform and month, each shift at the finest level at which its group has
    ``min_workers`` workers: 1 with the zone, 2 without, 3 the month alone, 4 the number of all others."""
    zones = users.select(F.col("id").alias("worker_id"),
                         F.nullif(compared_text(F.col("city_zone")), F.lit("")).alias("city_zone"))
    hourly = F.when(F.col("hours_worked") > 0, hourly_pay())
    sums = {"n": F.count(F.lit(1)), "pay": F.sum(hourly), "n_pay": F.count(hourly), "fee": F.sum(commission_rate()),
            "n_fee": F.count(commission_rate())}
    checkpoint_root(shifts.sparkSession)
    left = (shifts.groupBy("worker_id", compared_text(F.col("platform")).alias("platform"),
                           F.date_format("shift_date", "yyyy-MM").alias("month"))
            .agg(*[c.alias(name) for name, c in sums.items()]).join(zones, "worker_id", "left").checkpoint())
    columns = ["city_zone", "platform", "month"]
    out = None
    for level, keys in enumerate([columns, columns[1:], columns[2:]], 1):
        groups = left.filter("city_zone is not null") if level == 1 else left
        shown = (groups.groupBy(*keys)
                 .agg(F.count_distinct("worker_id").alias("worker_count"), *[F.sum(c).alias(c) for c in sums])
                 .filter(F.col("worker_count") >= min_workers).checkpoint())
        rows = shown.select(
            F.lit(level).alias("level"), *[F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in columns],
            F.col("n").alias("shifts_count"), "worker_count", F.try_divide("pay", "n_pay").alias("hourly_rate"),
            F.try_divide("fee", "n_fee").alias("commission_pct"))
        out = rows if out is None else out.unionByName(rows)
        left = left.join(shown.select(*keys), keys, "left_anti")
    rest = left.agg(F.sum("n").alias("shifts_count")).filter("shifts_count is not null").withColumn("level", F.lit(4))
    return out.unionByName(rest, allowMissingColumns=True)


# Reference SQL (DuckDB dialect) for the reports above, from all shifts without adding up per day first.

_PLAIN = r"lower(trim(regexp_replace({}, '[\s\p{{Z}}\x0B\x{{85}}]+', ' ', 'g')))"
_FEE = "CASE WHEN gross_earned > 0 THEN CAST(platform_deductions AS DOUBLE) / CAST(gross_earned AS DOUBLE) * 100 END"

SUSPECT_SHIFTS_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (
               PARTITION BY worker_id, shift_date, hours_worked, gross_earned, platform_deductions, net_received,
                            {_PLAIN.format('platform')} ORDER BY created_at, id) > 1 AS again FROM shifts),
d AS (SELECT worker_id, shift_date FROM s WHERE NOT again GROUP BY ALL HAVING sum(hours_worked) > 24),
r AS (SELECT id AS shift_id, worker_id, shift_date, net_received, list_filter([
        CASE WHEN again THEN 'repeat' END,
        CASE WHEN NOT again AND (worker_id, shift_date) IN (SELECT (worker_id, shift_date) FROM d) THEN 'impossible day' END,
        CASE WHEN id IN (SELECT shift_id FROM screenshots WHERE status = 'Flagged') THEN 'flagged evidence' END],
        lambda x: x IS NOT NULL) AS reasons FROM s)
SELECT * FROM r WHERE len(reasons) > 0
"""

COMPLAINT_EVIDENCE_SQL = f"""
WITH g AS (SELECT id, worker_id, {_PLAIN.format('platform')} AS p, CAST(created_at AS DATE) AS d FROM grievances),
s AS (SELECT *, {_PLAIN.format('platform')} AS p, {_FEE} AS fee,
             id IN (SELECT shift_id FROM screenshots WHERE status = 'Confirmed') AS ok FROM shifts),
j AS (SELECT g.id AS grievance_id, s.*, s.worker_id = g.worker_id AS own
      FROM g LEFT JOIN s ON s.p = g.p AND s.shift_date BETWEEN g.d - 30 AND g.d)
SELECT grievance_id, count(*) FILTER (own) AS shifts_count, count(*) FILTER (own AND ok) AS confirmed_count,
       CAST(coalesce(sum(net_received) FILTER (own), 0) AS DECIMAL(20,2)) AS net_total,
       CAST(coalesce(sum(greatest(gross_earned - platform_deductions - net_received, 0)) FILTER (own), 0)
            AS DECIMAL(20,2)) AS shortfall,
       avg(fee) FILTER (own) AS commission_pct, avg(fee) FILTER (NOT own) AS others_commission_pct
FROM j GROUP BY grievance_id
"""

_MEDIAN = "CAST(round(CAST(median(rate) AS DECIMAL(38,9)), 2) AS DECIMAL(12,2))"
WORKER_PAY_STANDING_SQL = f"""
WITH r AS (SELECT worker_id, city_zone, CAST(net_received AS DOUBLE) / CAST(hours_worked AS DOUBLE) AS rate
           FROM shifts JOIN users u ON u.id = worker_id
           WHERE city_zone IS NOT NULL AND hours_worked > 0 AND shift_date > DATE '2024-02-29'),
w AS (SELECT worker_id, city_zone, count(*) AS n, {_MEDIAN} AS own FROM r GROUP BY ALL),
z AS (SELECT city_zone, count(DISTINCT worker_id) AS m, {_MEDIAN} AS usual FROM r GROUP BY ALL)
SELECT worker_id, city_zone, n AS shifts_count, own AS own_rate, m AS zone_workers,
       CASE WHEN m >= 5 THEN usual END AS zone_rate,
       CASE WHEN m >= 5 THEN (SELECT count(*) FROM w o WHERE o.city_zone = w.city_zone AND o.own < w.own) * 100.0 / (m - 1)
            END AS lower_paid_pct
FROM w JOIN z USING (city_zone)
"""

_FIGURES = ("count(*) AS shifts_count, count(DISTINCT worker_id) AS worker_count, avg(pay) AS hourly_rate, "
            "avg(fee) AS commission_pct")
OPEN_PAY_DATA_SQL = f"""
WITH s AS (SELECT worker_id, nullif({_PLAIN.format('city_zone')}, '') AS z, {_PLAIN.format('platform')} AS p,
                  strftime(shift_date, '%Y-%m') AS m, {_FEE} AS fee,
                  CASE WHEN hours_worked > 0 THEN CAST(net_received AS DOUBLE) / CAST(hours_worked AS DOUBLE) END AS pay
           FROM shifts LEFT JOIN users u ON u.id = worker_id),
a AS (SELECT z, p, m, {_FIGURES} FROM s WHERE z IS NOT NULL GROUP BY ALL HAVING worker_count >= 5),
s2 AS (SELECT * FROM s ANTI JOIN a ON a.z = s.z AND a.p = s.p AND a.m = s.m),
b AS (SELECT p, m, {_FIGURES} FROM s2 GROUP BY ALL HAVING worker_count >= 5),
s3 AS (SELECT * FROM s2 ANTI JOIN b ON b.p = s2.p AND b.m = s2.m),
c AS (SELECT m, {_FIGURES} FROM s3 GROUP BY ALL HAVING worker_count >= 5),
s4 AS (SELECT * FROM s3 ANTI JOIN c ON c.m = s3.m)
SELECT 1 AS level, z AS city_zone, p AS platform, m AS month, shifts_count, worker_count, hourly_rate, commission_pct
FROM a
UNION ALL SELECT 2, NULL, p, m, shifts_count, worker_count, hourly_rate, commission_pct FROM b
UNION ALL SELECT 3, NULL, NULL, m, shifts_count, worker_count, hourly_rate, commission_pct FROM c
UNION ALL SELECT 4, NULL, NULL, NULL, count(*), NULL, NULL, NULL FROM s4 HAVING count(*) > 0
"""
