"""Certificate invariants on the sample tables and edge cases on made-up rows."""

import datetime as dt

import pytest

from builders import shift, table
from gigspark.operators import certificate_requests


def test_bad_requests_stop_no_others(spark):
    users = table(spark, "users", [{"id": i} for i in "ab"])
    shifts = table(spark, "shifts", [shift(1, "a", dt.date(2024, 1, 31)), shift(2, "a", dt.date(2024, 4, 29)), shift(3, "ghost")])
    rows = [("a", None, None), ("a", None, dt.date(2024, 4, 29)), ("a", dt.date(2024, 5, 1), None), ("ghost", None, None),
            ("ghost", dt.date(2025, 1, 1), None), (None, None, None), ("b", None, None)]
    asked = spark.createDataFrame(rows, "worker_id string, `from` date, `to` date")
    got = certificate_requests.requested_certificates(asked, users, shifts, table(spark, "screenshots", [])).collect()
    assert {(r.worker_id, str(r.period_from), r.status, r.totals and r.totals.shifts_count) for r in got} == {
        ("a", "2024-01-30", "issued", 2), ("a", "2024-05-01", "invalid period", None), ("ghost", "2024-01-30", "unknown worker", None),
        ("ghost", "2025-01-01", "invalid period", None), (None, "2024-01-30", "unknown worker", None), ("b", "2024-01-30", "issued", 0)}
    assert len(got) == 6 and all((r.monthly is None) == (r.status != "issued") for r in got)
