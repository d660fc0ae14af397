"""Shift-history and evidence jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigspark.functions.common import SNAPSHOT_AS_OF
from gigspark.operators import evidence as ev
from gigspark.sources.tables import Tables


def shift_history_pages(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF,
                        worker_id=None, start=None, end=None, platform=None, limit: int = 100,
                        offset: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ev.shift_history(t.shifts, t.screenshots, as_of, worker_id, start, end, platform,
                            limit, offset)


def shift_history_full_view(spark: SparkSession, tables_dir: str, worker_id=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ev.shift_history_full(t.shifts, t.screenshots, worker_id)


def worker_screenshot_pages(spark: SparkSession, tables_dir: str, worker_id=None,
                            limit: int = 50, offset: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ev.worker_screenshots(t.screenshots, t.shifts, worker_id, limit, offset)


def pending_queue_page(spark: SparkSession, tables_dir: str, limit: int = 50,
                       offset: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ev.pending_queue(t.screenshots, t.shifts, limit, offset)
