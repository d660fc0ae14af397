"""Income certificates for a batch of requests, each with its own worker and period.

Requests of one worker may overlap at will. Running sums per worker, platform and day answer every
period by two look-ups, so no shift is copied per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigspark.functions.common import as_of_ts, round_half_up
from gigspark.operators.certificates import STATUSES
from gigspark.session import checkpoint_root

MONEY = ("gross", "deductions", "net", "hours")
#: Sums kept per worker, platform and day.
SUMS = ("rows", "gross", "deductions", "net", "hours", *[f"n_{s.lower()}" for s in STATUSES])


def running_sums(cert_shifts: DataFrame) -> DataFrame:
    """Per worker, platform and day with shifts: the sums of all days up to it (``so_far``) and the next
    such day. However many shifts a worker has, there is at most one row per platform and day."""
    st = F.col("screenshot_status")
    daily = cert_shifts.groupBy("worker_id", "platform", F.col("shift_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("gross_earned").alias("gross"),
        F.sum("platform_deductions").alias("deductions"), F.sum("net_received").alias("net"),
        F.sum("hours_worked").alias("hours"), *[F.count_if(st == F.lit(s)).alias(f"n_{s.lower()}") for s in STATUSES])
    days = Window.partitionBy("worker_id", "platform").orderBy("day")
    return daily.select("worker_id", "platform", "day", F.lead("day").over(days).alias("next_day"),
                        F.struct(*[F.sum(c).over(days).cast("decimal(20,2)").alias(c) for c in SUMS]).alias("so_far"))


def sums_at(running: DataFrame, days: DataFrame) -> DataFrame:
    """How ``running`` stands at the end of each of ``days`` (worker_id, day), per platform of the worker.
    Before the first shift the sums are zero, and ``next_day`` is that shift's day."""
    zero = F.struct(*[F.lit(0).cast("decimal(20,2)").alias(c) for c in SUMS])
    platforms = running.groupBy("worker_id", "platform").agg(F.min("day").alias("first_day"))
    asked = days.distinct().join(platforms, "worker_id").withColumn("asked", F.lit(1))
    known = running.select("worker_id", "platform", "day", F.struct("so_far", "next_day").alias("at"), F.lit(0).alias("asked"))
    latest = Window.partitionBy("worker_id", "platform").orderBy("day", "asked")
    return (known.unionByName(asked, allowMissingColumns=True)
            .withColumn("at", F.last("at", ignorenulls=True).over(latest)).filter("asked = 1")
            .select("worker_id", "platform", "day", F.coalesce("at.so_far", zero).alias("so_far"),
                    F.when(F.col("at").isNull(), F.col("first_day")).otherwise(F.col("at.next_day")).alias("next_day")))


def requested_certificates(requests: DataFrame, users: DataFrame, shifts: DataFrame, screenshots: DataFrame,
                           as_of=None) -> DataFrame:
    """One certificate per distinct request (``worker_id``, ``from``, ``to``), each over its own period.

    A missing ``to`` is the date of ``as_of``, a missing ``from`` 90 days before ``to``. ``status`` tells
    whether the certificate is issued; a refused request has no figures and stops no other.

    Every sum over a period is the difference of two running sums, so a worker's shifts are read once
    however many of their requests overlap, and a request costs one row per platform and month.
    """
    checkpoint_root(requests.sparkSession)
    period = ["worker_id", "period_from", "period_to"]
    asked = requests.select("worker_id", F.coalesce(F.col("to").cast("date"), F.to_date(as_of_ts(as_of))).alias("period_to"),
                            F.col("from").cast("date").alias("period_from"))
    asked = asked.withColumn("period_from", F.coalesce("period_from", F.date_sub("period_to", 90))).distinct()
    known = users.select(F.col("id").alias("worker_id"), F.lit(True).alias("known")).distinct()
    status = (F.when(F.col("period_from") > F.col("period_to"), "invalid period")
              .when(F.col("known").isNull(), "unknown worker").otherwise("issued"))
    asked = asked.join(known, "worker_id", "left").select(*period, status.alias("status")).checkpoint()
    issued = asked.filter("status = 'issued'").select(*period)

    shots = screenshots.select(F.col("shift_id").alias("id"), F.col("status").alias("screenshot_status"))
    own = shifts.join(issued.select("worker_id").distinct(), "worker_id", "left_semi")
    running = running_sums(own.join(shots, "id", "left")).checkpoint()

    # Periods and the months in them, as the days before and at the end of each.
    active = running.groupBy("worker_id").agg(F.trunc(F.min("day"), "month").alias("first"), F.max("day").alias("last"))
    months = issued.join(active, "worker_id").select(*period, F.explode(F.when(
        F.greatest("first", "period_from") <= F.least("last", "period_to"),
        F.sequence(F.trunc(F.greatest("first", "period_from"), "month"), F.least("last", "period_to"),
                   F.expr("interval 1 month")))).alias("month"))
    months = months.select(*period, "month", F.date_sub(F.greatest("month", "period_from"), 1).alias("before"),
                           F.least(F.last_day("month"), "period_to").alias("end"))
    whole = issued.select(*period, F.date_sub("period_from", 1).alias("before"), F.col("period_to").alias("end"))
    bounds = F.explode(F.array("before", "end")).alias("day")
    at = sums_at(running, whole.select("worker_id", bounds).union(months.select("worker_id", bounds))).checkpoint()

    def between(spans: DataFrame, sums: DataFrame, keys: list[str]) -> DataFrame:
        """``spans`` with ``s`` and ``e``, the rows of ``sums`` before and at the end of each."""
        row = F.struct(*[c for c in sums.columns if c not in ["worker_id", "day"]])
        s = sums.select("worker_id", *keys, F.col("day").alias("before"), row.alias("s"))
        e = sums.select("worker_id", *keys, F.col("day").alias("end"), row.alias("e"))
        return spans.join(s, ["worker_id", "before"]).join(e, ["worker_id", *keys, "end"])

    def grown(c: str) -> Column:
        return F.col(f"e.{c}") - F.col(f"s.{c}")

    lines = between(whole, at.select("worker_id", "platform", "day", "so_far.*", "next_day"), ["platform"])
    lines = lines.select(*period, "platform", F.col("s.next_day").alias("first_shift_date"),
                         *[grown(c).cast("decimal(20,2)" if c in MONEY else "bigint").alias(c)
                           for c in SUMS]).filter("rows > 0")
    pct = round_half_up(F.col("n_confirmed") * 100 / F.col("rows"), 1).cast("double")
    line = F.struct("platform", F.col("rows").alias("shifts_count"), "gross", "deductions", "net",
                    F.col("n_confirmed").alias("verified_count"), pct.alias("verification_pct"))

    def total(c: str) -> Column:
        kind = "decimal(20,2)" if c in MONEY else "bigint"
        return F.coalesce(F.sum(c), F.lit(0)).cast(kind)

    with_status = [total(f"n_{s.lower()}") for s in STATUSES]
    names = ("verified_shifts", "pending_shifts", "flagged_shifts", "unverifiable_shifts")
    figures = issued.join(lines, period, "left").groupBy(*period).agg(
        F.struct(*[total(c).alias(c) for c in ("gross", "deductions", "net")], total("rows").alias("shifts_count"),
                 total("hours").alias("hours_total")).alias("totals"),
        F.array_sort(F.collect_list(F.when(F.col("rows") > 0, F.struct("first_shift_date", "platform", line.alias("line"))))
                     ).alias("lines"),
        F.struct(total("rows").alias("total_shifts"), *[c.alias(n) for c, n in zip(with_status, names)],
                 (total("rows") - sum(with_status, F.lit(0))).alias("no_screenshot_shifts")).alias("verification"))
    in_all = at.groupBy("worker_id", "day").agg(F.sum("so_far.rows").alias("rows"), F.sum("so_far.net").alias("net"))
    monthly = (between(months, in_all, []).filter(grown("rows") > 0).groupBy(*period).agg(F.array_sort(F.collect_list(F.struct(
        F.date_format("month", "yyyy-MM").alias("month"), grown("net").cast("decimal(20,2)").alias("net_total")))).alias("monthly")))
    none = F.array().cast("array<struct<month: string, net_total: decimal(20,2)>>")
    return (asked.join(figures.join(monthly, period, "left").withColumn("monthly", F.coalesce("monthly", none)), period, "left")
            .select(*period, "status", "totals", F.transform("lines", lambda x: x.line).alias("per_platform"), "monthly", "verification"))


def latest_periods(shifts: DataFrame) -> DataFrame:
    """A certificate request per worker for the 90 days up to their last shift."""
    return shifts.groupBy("worker_id").agg(F.max("shift_date").alias("to")).withColumn("from", F.lit(None).cast("date"))
