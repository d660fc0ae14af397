"""Plan shape: filters reach the Parquet scan, no Cartesian products, Python only where meant."""

import datetime as dt

import pytest

from builders import table
from gigspark.functions.common import global_rank
from gigspark.functions.similarity import numbered_bigrams
from gigspark.operators import clustering, matching
from gigspark.plans import anomalies as pa
from gigspark.plans import evidence as pe
from gigspark.plans import grievances as pg
from gigspark.plans import market as pm


def plan(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def most_rows(df):
    """The result's rows, and the most rows that any step of the executed plan made."""
    rows, made, steps = df.collect(), [0], [df._jdf.queryExecution().executedPlan()]
    while steps:
        step = steps.pop()
        kind = step.getClass().getSimpleName()
        inner = "executedPlan" if kind == "AdaptiveSparkPlanExec" else "plan" if kind.endswith("QueryStageExec") else None
        steps += [getattr(step, inner)()] if inner else [step.children().apply(i) for i in range(step.children().size())]
        if step.metrics().contains("numOutputRows"):
            made.append(step.metrics().apply("numOutputRows").value())
    return rows, max(made)


def complaints(spark, texts):
    return table(spark, "grievances", [{"id": f"g{i:03d}", "worker_id": "w", "platform": "P", "category": "C", "description": t, "status": "Open",
                                        "is_anonymous": False, "created_at": dt.datetime(2024, 1, 1)} for i, t in enumerate(texts)])


def test_date_window_pushed_to_scan(spark, sf01):
    p = plan(pm.city_median_report(spark, sf01))
    assert "PushedFilters: [IsNotNull(shift_date), GreaterThan(shift_date,2024-02-29)" in p


@pytest.mark.parametrize("job", [pm.city_median_report, pm.zone_distribution_report, pa.anomaly_report,
                                 pe.shift_history_pages, pg.similar_grievance_pairs,
                                 pg.grievance_details])
def test_no_cartesian_product(spark, sf01, job):
    p = plan(job(spark, sf01))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize("job", [pm.city_median_report, pa.anomaly_report,
                                 pg.similar_grievance_pairs])
def test_no_python_in_hot_path(spark, sf01, job):
    p = plan(job(spark, sf01))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_pages_limit_rows_before_shuffle(spark, sf01):
    assert "WindowGroupLimit" in plan(pe.shift_history_pages(spark, sf01))


def test_ranks_need_no_broadcast(spark):
    ranked = global_rank(spark.range(50, 0, -1), ["id"], "place")
    assert "Broadcast" not in plan(ranked)
    assert sorted(map(tuple, ranked.collect())) == [(i, i) for i in range(1, 51)]
    assert global_rank(spark.range(0), ["id"]).count() == 0


def test_bigrams_are_counted_where_their_text_is(spark):
    texts = spark.createDataFrame([("a", "abab"), ("b", "xy")], "id string, norm string")
    tokens = numbered_bigrams(texts)
    assert plan(tokens).count("Arguments: hashpartitioning") == 1
    assert {r.id: (len(set(r.tokens)), r.n_bigrams) for r in tokens.collect()} == {"a": (3, 3), "b": (1, 1)}


def test_approximate_search_lists_each_pair_once(spark):
    # Pairs agree in many hashes, and are not listed once for each.
    rows, made = most_rows(clustering.similar_grievances_approx(complaints(spark, [f"late payment again in week {i}" for i in range(100)])))
    assert made <= len(rows) == 100 * 99 // 2


def test_similar_texts_are_counted_together(spark):
    # Their tokens are not intersected pair by pair.
    similar = clustering.similar_grievances(complaints(spark, [f"late payment again in week {i}" for i in range(100)]))
    assert "array_intersect" not in plan(similar)
    rows, made = most_rows(similar)
    assert made <= len(rows) == 100 * 99 // 2


def test_matching_does_not_list_all_pairs_of_skill_sets(spark):
    jobs = [{"id": f"j{i}", "owner_id": "o", "skills": ["driving", f"need {i}"], "status": "open"} for i in range(60)]
    profiles = [{"id": f"w{i:03d}", "skills": ["driving", f"offer {i}"], "rating": i / 100} for i in range(300)]
    rows, made = most_rows(matching.match_workers_to_jobs(table(spark, "jobs", jobs), table(spark, "user_profiles", profiles), table(spark, "applications", [])))
    assert len(rows) == 600 and {r.worker_id for r in rows if r["rank"] == 1} == {"w299"}
    assert made < 60 * 300 / 10
