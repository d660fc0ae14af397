"""Streaming reports: a stop and restart mid-stream neither loses nor double-counts rows."""

import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import T0, shift, table
from gigspark.operators import anomalies as an
from gigspark.plans import streams
from gigspark.sources.tables import Tables
from gigspark.streaming import jobs as sj


def _stage(spark, sf01, name, scratch, order_col="created_at", parts=4):
    """Split a table into files in arrival order, each one micro-batch."""
    df = Tables(spark, sf01)[name]
    src = f"{scratch}/src"
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order_col, "id")))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{src}/part{p}")
    return src, df


def _run_two_phases(spark, src, scratch, name, start, parts=4):
    live = f"{scratch}/live"
    os.makedirs(live)
    for p in (1, 2):
        for f in os.listdir(f"{src}/part{p}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{src}/part{p}/{f}", f"{live}/{name}-{p}.parquet")
    start(spark, live, f"{scratch}/state", files_per_batch=1)
    for p in range(3, parts + 1):
        for f in os.listdir(f"{src}/part{p}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{src}/part{p}/{f}", f"{live}/{name}-{p}.parquet")
    start(spark, live, f"{scratch}/state", files_per_batch=1)
    start(spark, live, f"{scratch}/state", files_per_batch=1)


def test_top_complaints_restart(spark, sf01, scratch):
    # Files in id order, so one day's complaints arrive in several micro-batches.
    src, df = _stage(spark, sf01, "grievances", scratch, order_col="id")
    _run_two_phases(spark, src, scratch, "grievances", sj.stream_top_complaints)
    got = sj.top_complaints_current(spark, f"{scratch}/state")
    want = df.groupBy("category", "platform", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("complaint_count"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_unusual_deduction_restart_equals_batch(spark, sf01, scratch):
    src, df = _stage(spark, sf01, "shifts", scratch)
    _run_two_phases(spark, src, scratch, "shifts", sj.stream_unusual_deduction)
    got = sj.unusual_deduction_current(spark, f"{scratch}/state")
    want = an.unusual_deduction(an.table_input(df)).drop("explanation")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_commission_trends_stream_matches_batch(spark, sf01, scratch):
    src, df = _stage(spark, sf01, "shifts", scratch)
    _run_two_phases(spark, src, scratch, "shifts", sj.stream_commission_trends)
    got = {(r.platform, r.shift_date): (r.shift_count, r.rated_count, str(r.avg_commission_rate))
           for r in sj.commission_trends_current(spark, f"{scratch}/state").collect()}
    rate = F.when(F.col("gross_earned") > 0, F.col("platform_deductions").cast("double") / F.col("gross_earned").cast("double") * 100)
    want = df.groupBy("platform", "shift_date").agg(F.count(F.lit(1)).alias("n"), F.count(rate).alias("r"), F.avg(rate).alias("a"))
    w = {(r.platform, r.shift_date): (r.n, r.r) for r in want.collect()}
    assert {k: v[:2] for k, v in got.items()} == w


def test_tag_hours_restart(spark, sf01, scratch):
    src, df = _stage(spark, sf01, "grievance_tags", scratch, order_col="id")
    _run_two_phases(spark, src, scratch, "grievance_tags", sj.stream_trending_tag_volume)
    got = sj.tag_hours_current(spark, f"{scratch}/state")
    want = df.groupBy("tag_name", F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("uses"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_commission_trends_of_a_table_stored_as_a_folder(spark, scratch):
    table(spark, "shifts", [shift(i) for i in range(4)]).repartition(2).write.parquet(f"{scratch}/shifts.parquet")
    [row] = streams.stream_commission_trends_job(spark, scratch, f"{scratch}/state").collect()
    assert (row.platform, row.shift_count, row.rated_count, row.commission_sum) == ("Zipride", 4, 4, 80.0)


def test_tag_hours_of_a_table_stored_as_a_folder(spark, scratch):
    rows = [{"id": f"t{i}", "grievance_id": "g1", "tag_name": "late pay", "created_at": T0} for i in range(3)]
    table(spark, "grievance_tags", rows).repartition(2).write.parquet(f"{scratch}/grievance_tags.parquet")
    [row] = streams.stream_trending_tag_volume_job(spark, scratch, f"{scratch}/state").collect()
    assert (row.tag_name, row.hour, row.uses) == ("late pay", T0, 3)


def test_top_complaints_of_a_table_stored_as_a_folder(spark, scratch):
    rows = [{"id": f"g{i}", "category": "pay", "platform": "Zipride", "created_at": T0} for i in range(3)]
    table(spark, "grievances", rows).repartition(2).write.parquet(f"{scratch}/grievances.parquet")
    [row] = streams.stream_top_complaints_job(spark, scratch, f"{scratch}/state").collect()
    assert (row.category, row.platform, row.day, row.complaint_count) == ("pay", "Zipride", T0.date(), 3)


def test_unusual_deduction_of_a_table_stored_as_a_folder(spark, scratch):
    rows = [shift(i, ded="60.00" if i == 9 else "20.00") for i in range(10)]
    table(spark, "shifts", rows).repartition(2).write.parquet(f"{scratch}/shifts.parquet")
    [row] = streams.stream_unusual_deduction_job(spark, scratch, f"{scratch}/state").collect()
    assert (row.shift_id, row.observed_commission_pct, row.average_commission_pct) == ("s0009", 60.0, 24.0)
