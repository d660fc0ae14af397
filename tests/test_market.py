"""Privacy floors, windows and parameters of the market reports on made-up rows."""

import datetime as dt

from builders import shift, table
from gigspark.functions.common import clamp_days
from gigspark.operators import market, pay_reports


def _users(spark, zones):
    return table(spark, "users", [{"id": f"w{i}", "email": f"w{i}@example.test", "full_name": f"W {i}",
                                   "city_zone": z, "created_at": dt.datetime(2023, 1, 1)}
                                  for i, z in enumerate(zones)])


def test_city_median_floor_and_interpolation(spark):
    users = _users(spark, ["A"] * 5 + ["B"] * 4 + [None])
    rows = []
    for i in range(5):
        rows.append(shift(i, worker=f"w{i}", hours="10.00", gross=f"{100 + 10 * i}.00", ded="0.00",
                          date=dt.date(2024, 4, 20)))
    rows.append(shift(50, worker="w5", date=dt.date(2024, 4, 20)))
    rows.append(shift(51, worker="w9", date=dt.date(2024, 4, 20)))
    # Outside the strict 60-day window (today - 60 days exactly is excluded).
    rows.append(shift(52, worker="w0", hours="1.00", gross="999.00", ded="0.00", date=dt.date(2024, 2, 29)))
    out = {r.city_zone: r for r in market.city_median(table(spark, "shifts", rows), users).collect()}
    assert set(out) == {"A", "B"}
    assert str(out["A"].median_hourly_rate) == "12.00" and out["A"].sample_size == 5 and out["A"].note is None
    assert out["B"].median_hourly_rate is None and out["B"].sample_size == 1
    assert out["B"].note.startswith("Not enough data")


def test_city_median_requested_zone_without_data(spark):
    users = _users(spark, ["A"])
    out = market.city_median(table(spark, "shifts", [shift(1, worker="w0")]), users, city_zone="Nowhere").collect()
    assert len(out) == 1 and out[0].sample_size == 0 and out[0].median_hourly_rate is None


def test_day_parameters():
    assert clamp_days(None, 30, 90) == 30
    assert clamp_days("abc", 30, 90) == 30
    assert clamp_days(0, 30, 90) == 30
    assert clamp_days(-5, 30, 90) == 30
    assert clamp_days(500, 30, 90) == 90
    assert clamp_days(-5, 7, None, negative_is_default=False) == -5


def test_zone_distribution_drops_small_zones(spark):
    users = _users(spark, ["A", "A", "A", "B", "B"])
    rows = [shift(i, worker=f"w{i}", date=dt.date(2024, 4, 25)) for i in range(5)]
    out = market.zone_distribution(table(spark, "shifts", rows), users).collect()
    assert [r.city_zone for r in out] == ["A"] and out[0].worker_count == 3


def test_vulnerability_flags_strict_twenty_percent(spark):
    users = _users(spark, ["A", "A", "A"])
    rows = [shift(1, worker="w0", gross="100.00", ded="0.00", date=dt.date(2024, 3, 5)),
            shift(2, worker="w0", gross="80.00", ded="0.00", date=dt.date(2024, 4, 5)),   # exactly 20%
            shift(3, worker="w1", gross="100.00", ded="0.00", date=dt.date(2024, 3, 5)),
            shift(4, worker="w1", gross="79.99", ded="0.00", date=dt.date(2024, 4, 5)),
            shift(5, worker="w2", gross="50.00", ded="0.00", date=dt.date(2024, 3, 31))]  # nothing this month
    out = {r.current_month_total: r for r in market.vulnerability_flags(table(spark, "shifts", rows), users).collect()}
    assert len(out) == 2
    assert str(min(out).__str__()) == "0.00" and str(out[min(out)].drop_percentage) == "100.0"


def test_top_complaints_window_counts_time_of_day(spark):
    g = table(spark, "grievances", [
        {"id": "g1", "worker_id": "w", "platform": "P", "category": "C", "description": "x", "status": "Open",
         "is_anonymous": False, "created_at": dt.datetime(2024, 4, 22, 12, 0, 0)},
        {"id": "g2", "worker_id": "w", "platform": "P", "category": "C", "description": "x", "status": "Open",
         "is_anonymous": False, "created_at": dt.datetime(2024, 4, 22, 12, 0, 1)}])
    out = market.top_complaints(g).collect()
    assert out[0].complaint_count == 1


def test_complaint_evidence_sums_days_without_a_row_per_complaint_and_day(spark, capsys):
    shifts = table(spark, "shifts", [shift(i, worker=w, date=d) for i, (w, d) in enumerate(
        [("w1", dt.date(2024, 3, 1)), ("w1", dt.date(2024, 3, 2)), ("w1", dt.date(2024, 4, 1)), ("w1", dt.date(2024, 4, 2)),
         ("w2", dt.date(2024, 3, 9))])])
    filed = table(spark, "grievances", [{"id": i, "worker_id": w, "platform": "zipride", "created_at": dt.datetime(2024, 4, 1, 9)}
                                        for i, w in [("g1", "w1"), ("g2", "w3")]])
    found = pay_reports.complaint_evidence(filed, shifts, table(spark, "screenshots", []))
    got = {r.grievance_id: (r.shifts_count, float(r.net_total), r.commission_pct, r.others_commission_pct) for r in found.collect()}
    assert got == {"g1": (2, 160.0, 20.0, 20.0), "g2": (0, 0.0, None, 20.0)}
    found.explain()
    assert "Generate" not in capsys.readouterr().out
