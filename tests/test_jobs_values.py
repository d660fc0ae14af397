"""Jobs that combine reports or approximate them, against the exact single reports."""

import json

from builders import request, table
from gigspark.operators import clustering, market
from gigspark.plans import anomalies as pa
from gigspark.plans import grievances as pg
from gigspark.plans import market as pm
from gigspark.sources.tables import Tables, read_state
from pyspark.sql import functions as F


def test_market_report_counts_the_rows_of_each_report(spark, sf01, scratch):
    got = {(r.report, r.subject): r.row_count for r in pm.market_report(spark, sf01, out_dir=f"{scratch}/r").collect()}
    want = {}
    for name, frame, subject in [
            ("city_median", pm.city_median_report(spark, sf01), "city_zone"), ("commission_trends", pm.commission_trends_report(spark, sf01, days=30), "platform"),
            ("zone_distribution", pm.zone_distribution_report(spark, sf01, days=30), "city_zone"),
            ("vulnerability_flags", pm.vulnerability_flags_report(spark, sf01), None), ("top_complaints", pm.top_complaints_report(spark, sf01, days=7), "platform")]:
        for r in frame.collect():
            key = (name, r[subject] if subject else "*")
            want[key] = want.get(key, 0) + 1
    assert got == want and len({name for name, _ in got}) == 5
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/r/city_median").collect()]
    assert all("note" in line and "median_hourly_rate" in line for line in lines)


def test_approximate_medians_stay_within_one_percent_of_ranks(spark, sf01):
    t = Tables(spark, sf01)
    exact = {r.city_zone: r for r in market.city_median(t.shifts, t.users).collect()}
    near = {r.city_zone: r for r in market.city_median_approx(t.shifts, t.users).collect()}
    assert {z: (r.sample_size, r.note) for z, r in near.items()} == {z: (r.sample_size, r.note) for z, r in exact.items()}
    rates = (t.shifts.filter("shift_date > '2024-02-29'").join(t.users.select(F.col("id").alias("worker_id"), "city_zone"), "worker_id")
             .select("city_zone", (F.col("net_received").cast("double") / F.col("hours_worked").cast("double")).alias("rate")))
    by_zone = {r.city_zone: sorted(r.rates) for r in rates.groupBy("city_zone").agg(F.collect_list("rate").alias("rates")).collect()}
    for zone, r in near.items():
        if r.median_hourly_rate is not None:
            values = by_zone[zone]
            below, upto = sum(v < r.median_hourly_rate for v in values), sum(v <= r.median_hourly_rate for v in values)
            slack = max(1, 0.01 * len(values))
            assert below - slack <= len(values) / 2 <= upto + slack


def test_approximate_pairs_are_true_and_nearly_all(spark, data_root):
    g = Tables(spark, f"{data_root}/sf0.1").grievances
    exact = {(r.id_a, r.id_b): r.similarity for r in clustering.similar_grievances(g).collect()}
    near = {(r.id_a, r.id_b): r.similarity for r in clustering.similar_grievances_approx(g).collect()}
    assert near.items() <= exact.items() and len(near) >= 0.95 * len(exact)
    close = {k for k, s in exact.items() if s >= 0.6}
    assert len(close & near.keys()) >= 0.95 * len(close)


def test_clustering_is_applied_before_summaries(spark, sf01, scratch):
    t = Tables(spark, sf01)
    got = pg.cluster_and_summarize(spark, sf01, out_dir=f"{scratch}/run")
    updated = read_state(spark, f"{scratch}/run/clustering/grievances", "grievances")
    new = clustering.cluster_grievances(t.grievances).checkpoint()
    assert new.count() > 0
    assert updated.filter("cluster_id is not null").count() == t.grievances.filter("cluster_id is not null").count() + new.count()
    sizes = {r.cluster_id: r.member_count for r in got.collect()}
    assert {r.cluster_id: r.cluster_size for r in new.collect()}.items() <= sizes.items()
    # A second run finds nothing new and gives the same summaries.
    again = pg.cluster_and_summarize(spark, f"{scratch}/run/clustering", out_dir=f"{scratch}/again")
    assert {r.cluster_id: r.member_count for r in again.collect()} == sizes


def test_scoring_requests_get_one_report_each(spark, scratch):
    def body(worker, fees):
        return {"worker_id": worker, "shifts": [
            {"id": str(i), "shift_date": f"2024-01-{i + 1:02d}", "platform": "P", "hours_worked": 1, "gross_earned": 100, "platform_deductions": fee,
             "net_received": 100 - fee} for i, fee in enumerate(fees)]}

    rows = [request(1, "/anomaly/detect", body("a", [20] * 6 + [90])), request(2, "/anomaly/detect", body("a", [20] * 3)),
            request(3, "/anomaly/detect", "{"), request(2, "/anomaly/detect", body("a", [20] * 3))]
    table(spark, "api_requests", rows).write.parquet(f"{scratch}/api_requests.parquet")
    got = {r.request_id: r for r in pa.anomaly_payload_report(spark, scratch).collect()}
    assert {i: (r.status, r.worker_id, r.total_shifts_analyzed, r.anomalies_found) for i, r in got.items()} == {
        1: ("ok", "a", 7, 1), 2: ("ok", "a", 3, 0), 3: ("rejected", None, None, None)}
    assert [a.shift_id for a in got[1].anomalies] == ["6"]
