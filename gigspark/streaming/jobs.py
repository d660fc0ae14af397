"""Structured Streaming versions of the incremental reports.

Counting reports use additive micro-batch partials: each micro-batch is aggregated on its own
(a plain batch aggregation inside ``foreachBatch``) and written to a folder named by its batch id (an idempotent overwrite, so a
batch replayed after a failure replaces its own output). The current result is the sum of all
partials, which counts late rows in their own day or hour however late they arrive and keeps no
ever-growing state in the stream. The unusual-deduction alert keeps per-worker statistics in
Spark's checkpointed state store (a streaming aggregation in update mode; each batch writes the
workers it changed), so the baseline survives a restart and the latest row per worker is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigspark.functions.common import round_half_even, round_half_up
from gigspark.operators.market import commission_rate
from gigspark.sources.schemas import SCHEMAS


def table_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's Parquet files in ``source_dir`` read as a stream with the declared schema: files named
    ``<name>.parquet`` or ``<name>-*.parquet``, or the files in a folder of such a name."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


def _write_partials(stream: DataFrame, aggregate, checkpoint: str, sink: str, available_now: bool = True,
                    output_mode: str = "append"):
    """Run ``stream`` through ``foreachBatch``: each micro-batch is turned into rows by
    ``aggregate`` (a plain batch aggregation) and written to its own batch-id folder."""
    def write(batch: DataFrame, batch_id: int):
        aggregate(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _run(query, wait: bool = True):
    if wait:
        query.awaitTermination()
    return query


def complaint_day_partials(stream: DataFrame) -> DataFrame:
    return (stream.groupBy("category", "platform", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))


def stream_top_complaints(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch=None,
                          wait: bool = True):
    q = _write_partials(table_stream(spark, source_dir, "grievances", files_per_batch), complaint_day_partials,
                        f"{state_dir}/checkpoint", f"{state_dir}/partials")
    return _run(q, wait)


def top_complaints_current(spark: SparkSession, state_dir: str) -> DataFrame:
    p = spark.read.parquet(f"{state_dir}/partials")
    return (p.groupBy("category", "platform", "day")
            .agg(F.sum("n").cast("bigint").alias("complaint_count")))


def tag_hour_partials(stream: DataFrame) -> DataFrame:
    return (stream.groupBy("tag_name", F.window("created_at", "1 hour").start.alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def stream_trending_tag_volume(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch=None,
                               wait: bool = True):
    q = _write_partials(table_stream(spark, source_dir, "grievance_tags", files_per_batch), tag_hour_partials,
                        f"{state_dir}/checkpoint", f"{state_dir}/partials")
    return _run(q, wait)


def tag_hours_current(spark: SparkSession, state_dir: str) -> DataFrame:
    p = spark.read.parquet(f"{state_dir}/partials")
    return p.groupBy("tag_name", "hour").agg(F.sum("n").cast("bigint").alias("uses"))


def commission_partials(stream: DataFrame) -> DataFrame:
    rate = commission_rate()
    return (stream.groupBy("platform", "shift_date")
            .agg(F.count(F.lit(1)).alias("shift_count"), F.count(rate).alias("rated_count"),
                 F.sum(rate).alias("commission_sum")))


def stream_commission_trends(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch=None,
                             wait: bool = True):
    q = _write_partials(table_stream(spark, source_dir, "shifts", files_per_batch), commission_partials,
                        f"{state_dir}/checkpoint", f"{state_dir}/partials")
    return _run(q, wait)


def commission_trends_current(spark: SparkSession, state_dir: str) -> DataFrame:
    p = spark.read.parquet(f"{state_dir}/partials")
    g = p.groupBy("platform", "shift_date").agg(
        F.sum("shift_count").cast("bigint").alias("shift_count"),
        F.sum("rated_count").cast("bigint").alias("rated_count"),
        F.sum("commission_sum").alias("commission_sum"))
    avg = F.when(F.col("rated_count") > 0, round_half_up(F.col("commission_sum") / F.col("rated_count"), 2))
    return g.select("platform", "shift_date", "shift_count", "rated_count",
                    F.coalesce("commission_sum", F.lit(0.0)).alias("commission_sum"),
                    avg.alias("avg_commission_rate"))


def stream_unusual_deduction(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch=None,
                             wait: bool = True):
    """Two queries over the shift stream: per-worker rate statistics kept in the state store
    (updated rows written per batch), and the rated shifts appended to a file sink."""
    stream = table_stream(spark, source_dir, "shifts", files_per_batch).withColumn("rate", commission_rate())
    stats = (stream.groupBy("worker_id")
             .agg(F.count(F.lit(1)).alias("n_all"), F.count("rate").alias("n_rates"),
                  F.avg("rate").alias("mean"), F.stddev_samp("rate").alias("sd")))
    q1 = _write_partials(stats, lambda batch: batch, f"{state_dir}/checkpoint_stats", f"{state_dir}/stats",
                         output_mode="update")
    rated = stream.filter(F.col("rate").isNotNull()).select(
        "worker_id", F.col("id").alias("shift_id"), "shift_date", "platform", "rate")
    w2 = (rated.writeStream.format("parquet").option("path", f"{state_dir}/rated")
          .option("checkpointLocation", f"{state_dir}/checkpoint_rated"))
    w2 = w2.trigger(availableNow=True)
    q2 = w2.start()
    _run(q1, wait)
    _run(q2, wait)
    return q1, q2


def unusual_deduction_current(spark: SparkSession, state_dir: str, min_shifts: int = 5, sigmas: float = 2.0,
                              min_points: float = 5.0) -> DataFrame:
    """Alerts under the latest baseline of each worker: alerts that a grown baseline no longer
    supports are gone."""
    s = spark.read.parquet(f"{state_dir}/stats")
    latest = s.groupBy("worker_id").agg(F.max_by(F.struct("n_all", "n_rates", "mean", "sd"), "batch_id").alias("s"))
    latest = latest.select("worker_id", "s.*").filter(
        (F.col("n_all") >= min_shifts) & (F.col("n_rates") >= 2) & (F.col("sd") > 0))
    rated = spark.read.parquet(f"{state_dir}/rated")
    flagged = rated.join(latest, "worker_id").filter(
        (F.col("rate") > F.col("mean") + sigmas * F.col("sd")) & (F.col("rate") > F.col("mean") + min_points))
    return flagged.select("worker_id", "shift_id", "shift_date", F.lit("high").alias("severity"),
                          round_half_even("rate", 1).alias("observed_commission_pct"),
                          round_half_even("mean", 1).alias("average_commission_pct"),
                          round_half_even((F.col("rate") - F.col("mean")) / F.col("sd"), 1)
                          .alias("std_deviations_above_mean"))
