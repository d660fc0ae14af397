"""The platform scorecard and the list of repeated shifts, on made-up tables."""

import datetime as dt

import pytest

from builders import shift, table
from gigspark.operators.market import platform_scorecard


def test_scorecard_joins_pay_and_complaints(spark):
    may = dt.date(2024, 5, 2)
    rows = [shift(1), shift(2, platform="zipride ", ded="40.00", worker="w2"), shift(3, date=may, gross="0.00", ded="0.00")]
    complaints = [{"id": str(i), "platform": p, "created_at": dt.datetime(2024, m, 3)}
                  for i, (p, m) in enumerate([("Zipride", 4), ("Other  Co", 4), ("other co", 4)])]
    found = platform_scorecard(table(spark, "shifts", rows), table(spark, "grievances", complaints))
    got = {(r.platform, r.month): tuple(r)[2:] for r in found.collect()}
    assert got == {("zipride", "2024-04"): (2, 2, pytest.approx(30), None, pytest.approx(8.75), 1, 500.0),
                   ("zipride", "2024-05"): (1, 1, None, pytest.approx(30), 0.0, 0, 0.0),
                   ("other co", "2024-04"): (0, 0, None, None, None, 2, None)}
