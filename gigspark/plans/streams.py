"""Run each streaming report over a folder of tables to completion and return its result.

The table's files are consumed as a stream (``availableNow``), state and partial results are
kept under a fresh folder of the shared checkpoint area, and the current result is read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigspark.session import output_dir
from gigspark.streaming import jobs as sj


def stream_top_complaints_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or output_dir(spark, "stream_top_complaints")
    sj.stream_top_complaints(spark, tables_dir, state)
    return sj.top_complaints_current(spark, state)


def stream_trending_tag_volume_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or output_dir(spark, "stream_trending_tag_volume")
    sj.stream_trending_tag_volume(spark, tables_dir, state)
    return sj.tag_hours_current(spark, state)


def stream_commission_trends_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or output_dir(spark, "stream_commission_trends")
    sj.stream_commission_trends(spark, tables_dir, state)
    return sj.commission_trends_current(spark, state)


def stream_unusual_deduction_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or output_dir(spark, "stream_unusual_deduction")
    sj.stream_unusual_deduction(spark, tables_dir, state)
    return sj.unusual_deduction_current(spark, state)
