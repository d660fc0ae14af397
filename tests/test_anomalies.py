"""Boundary cases of the three earnings rules on hand-built shifts (all values made up)."""

import datetime as dt
import statistics

from builders import shift, table
from gigspark.operators import anomalies as an


def _rates_worker(spark, deductions, worker="w1"):
    rows = [shift(i, worker=worker, gross="100.00", ded=f"{d:.2f}", date=dt.date(2024, 1, 1) + dt.timedelta(days=i))
            for i, d in enumerate(deductions)]
    return an.table_input(table(spark, "shifts", rows))


def test_unusual_deduction_cannot_fire_on_five_rates(spark):
    # With five rates the largest sample z-score is (n-1)/sqrt(n) < 2.
    df = _rates_worker(spark, [10, 10, 10, 10, 90])
    assert an.unusual_deduction(df).count() == 0


def test_unusual_deduction_fires_on_six_rates(spark):
    ded = [10, 10, 10, 10, 10, 90]
    out = an.unusual_deduction(_rates_worker(spark, ded)).collect()
    assert len(out) == 1
    m, s = statistics.mean(ded), statistics.stdev(ded)
    assert out[0].observed_commission_pct == 90.0
    assert out[0].average_commission_pct == round(m, 1)
    assert abs(out[0].std_deviations_above_mean - round((90 - m) / s, 1)) < 1e-9


def test_unusual_deduction_needs_five_points_above_mean(spark):
    # Tight rates: 2 sigma is exceeded but not by five points.
    ded = [20, 20, 20, 20, 20, 20, 20, 20, 20, 24]
    assert an.unusual_deduction(_rates_worker(spark, ded)).count() == 0


def test_zero_gross_counts_towards_minimum_but_not_baseline(spark):
    rows = [shift(i, gross="100.00", ded="10.00") for i in range(4)]
    rows += [shift(10 + i, gross="0.00", ded="0.00", net="0.00") for i in range(3)]
    rows += [shift(20, gross="100.00", ded="90.00")]
    df = an.table_input(table(spark, "shifts", rows))
    # 8 shifts, 5 rates [10,10,10,10,90]: z = 1.79 < 2, no flag.
    assert an.unusual_deduction(df).count() == 0


def test_income_drop_thresholds(spark):
    def weeks(recent_net):
        rows = []
        for w in range(3):
            for k in range(4 if w < 2 else 2):
                net = "100.00" if w < 2 else f"{recent_net / 2:.2f}"
                rows.append(shift(w * 10 + k, date=dt.date(2024, 1, 1) + dt.timedelta(weeks=w, days=k),
                                  gross=net, ded="0.00"))
        return an.table_input(table(spark, "shifts", rows))
    # Earlier weeks total 400 each. A drop of exactly 30% is not flagged.
    assert an.income_drop(weeks(280)).count() == 0
    r = an.income_drop(weeks(278)).collect()
    assert len(r) == 1 and r[0].severity == "medium" and r[0].drop_percentage == 30
    assert an.income_drop(weeks(200)).collect()[0].severity == "medium"  # exactly 50%
    r = an.income_drop(weeks(198)).collect()[0]
    assert r.severity == "high" and str(r.historical_weekly_average) == "400.00"
    assert r.recent_week_start == dt.date(2024, 1, 15)


def test_income_drop_needs_ten_shifts(spark):
    rows = [shift(i, date=dt.date(2024, 1, 1) + dt.timedelta(weeks=i // 3)) for i in range(9)]
    assert an.income_drop(an.table_input(table(spark, "shifts", rows))).count() == 0


def test_hourly_rate_decline_orders_ties_by_input(spark):
    rows = [shift(i, date=dt.date(2024, 1, 1) + dt.timedelta(days=i), hours="10.00", gross="100.00", ded="0.00")
            for i in range(5)]
    # Three shifts on the same last date; creation order decides which are the last three.
    last = dt.date(2024, 2, 1)
    rows += [shift(10 + i, date=last, hours="10.00", gross="80.00", ded="0.00") for i in range(3)]
    out = an.hourly_rate_decline(an.table_input(table(spark, "shifts", rows))).collect()
    assert len(out) == 1
    assert str(out[0].recent_hourly_rate) == "8.00" and str(out[0].historical_hourly_rate) == "10.00"
    assert out[0].drop_percentage == 20


def test_hourly_rate_decline_strict_fifteen_percent(spark):
    rows = [shift(i, date=dt.date(2024, 1, 1) + dt.timedelta(days=i), hours="10.00", gross="100.00", ded="0.00")
            for i in range(5)]
    rows += [shift(10 + i, date=dt.date(2024, 2, 1) + dt.timedelta(days=i), hours="10.00", gross="85.00", ded="0.00")
             for i in range(3)]
    assert an.hourly_rate_decline(an.table_input(table(spark, "shifts", rows))).count() == 0


def test_anomaly_report_order_and_summary(spark):
    ded = [10, 10, 10, 10, 10, 10, 10, 90, 95, 10, 10, 10]
    rows = [shift(i, gross="100.00", ded=f"{d:.2f}", date=dt.date(2024, 1, 1) + dt.timedelta(days=i))
            for i, d in enumerate(ded)]
    rows.append(shift(99, worker="clean", gross="100.00", ded="10.00"))
    rep = {r.worker_id: r for r in an.anomaly_report(an.table_input(table(spark, "shifts", rows))).collect()}
    assert rep["clean"].anomalies_found == 0 and rep["clean"].anomalies == []
    assert rep["clean"].summary == "Analyzed 1 shifts. No unusual patterns detected. Earnings look normal."
    types = [a.type for a in rep["w1"].anomalies]
    assert types[:2] == ["unusual_deduction", "unusual_deduction"]
    assert [a.shift_id for a in rep["w1"].anomalies[:2]] == ["s0007", "s0008"]
    assert rep["w1"].summary.startswith("Analyzed 12 shifts and found ")


def test_findings_count_for_each_platform_and_month(spark):
    day = dt.date(2024, 1, 1)
    rows = [shift(i, "a", day + dt.timedelta(days=7 * i), platform="X") for i in range(9)]  # 20 % each, the last week poor
    rows += [shift(20, "a", dt.date(2024, 3, 4), gross="10.00", ded="2.00", platform="X"),
             shift(21, "a", dt.date(2024, 3, 5), gross="10.00", ded="9.00", platform="Y")]
    got = an.findings_by_platform(an.table_input(table(spark, "shifts", rows))).collect()
    assert {(r.platform, r.month): tuple(r)[2:] for r in got} == {("Y", "2024-03"): (1, 1, 1), ("X", "2024-03"): (0, 1, 1), ("X", "2024-02"): (0, 0, 1)}
