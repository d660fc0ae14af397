"""Reporting instants do not depend on the time zone of the machine."""

import datetime as dt
import time

from gigspark.operators import grievances, market


def test_bounds_are_utc_wherever_the_job_is_started(spark, monkeypatch):
    row = {"category": "c", "platform": "p", "tag_name": "t"}
    at = [dt.datetime(2024, 4, 21, 23, tzinfo=dt.timezone.utc), dt.datetime(2024, 4, 22, 1, tzinfo=dt.timezone.utc)]
    filed = spark.createDataFrame([(*row.values(), t) for t in at], "category string, platform string, tag_name string, created_at timestamp")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        top = market.top_complaints(filed, "2024-04-29 00:00:00").collect()
        tags = grievances.trending_tag_volume(filed, "2024-04-29 00:00:00").collect()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert [r.complaint_count for r in top] == [1] and [r["count"] for r in tags] == [1]
