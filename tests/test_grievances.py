"""Complaint similarity, greedy clustering, feed masking and tag trends on made-up complaints."""

import datetime as dt
import re
from collections import Counter

from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from builders import table
from gigspark.operators import clustering, grievances

WS = re.compile(r"\s")


def dice_model(a, b):
    a, b = WS.sub("", a), WS.sub("", b)
    if a == b:
        return 1.0
    if len(a) < 2 or len(b) < 2:
        return 0.0
    x, y = Counter(a[i:i + 2] for i in range(len(a) - 1)), Counter(b[i:i + 2] for i in range(len(b) - 1))
    return 2 * sum((x & y).values()) / (sum(x.values()) + sum(y.values()))


def _complaints(spark, texts, platform="P", category="C", status="Open"):
    rows = [{"id": f"g{i:03d}", "worker_id": "w", "platform": platform, "category": category,
             "description": t, "status": status, "is_anonymous": False,
             "created_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)} for i, t in enumerate(texts)]
    return table(spark, "grievances", rows)


def _pairs_model(texts, threshold=0.35):
    out = {}
    for i in range(len(texts)):
        for j in range(i + 1, len(texts)):
            s = dice_model(texts[i], texts[j])
            if s > threshold:
                out[(f"g{i:03d}", f"g{j:03d}")] = s
    return out


ALPHABET = st.sampled_from(list("abcab ba \tXY"))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(ALPHABET, min_size=0, max_size=12), min_size=2, max_size=8))
def test_similar_pairs_equal_all_pairs_model(spark, texts):
    got = {(r.id_a, r.id_b): r.similarity for r in clustering.similar_grievances(_complaints(spark, texts)).collect()}
    want = _pairs_model(texts)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_repeated_bigrams_count_as_multiset(spark):
    # "aaaa" has bigrams {aa x3}; "aa" has {aa x1}: Dice = 2*1/(3+1) = 0.5.
    got = clustering.similar_grievances(_complaints(spark, ["aaaa", "aa"])).collect()
    assert len(got) == 1 and abs(got[0].similarity - 0.5) < 1e-12


def test_equal_short_texts_pair_and_blocks_do_not_mix(spark):
    # No-break spaces around the x are removed like any other white space.
    g = _complaints(spark, ["x", "\u00a0x\u00a0"]).unionByName(
        _complaints(spark, ["x"], platform="Q").withColumn("id", F.lit("q1")))
    got = clustering.similar_grievances(g).collect()
    assert [(r.id_a, r.id_b, r.similarity) for r in got] == [("g000", "g001", 1.0)]


def test_salted_grid_gives_the_same_pairs(spark):
    texts = [f"the app took {i % 7} percent more fee today" for i in range(40)]
    g = _complaints(spark, texts)
    plain = {(r.id_a, r.id_b) for r in clustering.similar_grievances(g).collect()}
    salted = {(r.id_a, r.id_b) for r in clustering.similar_grievances(g, pairs_per_cell=16).collect()}
    assert plain == salted == set(_pairs_model(texts))


def sweep_model(texts, min_size=3):
    pairs = _pairs_model(texts)
    ids = [f"g{i:03d}" for i in range(len(texts))]
    assigned, out = set(), {}
    for i, s in enumerate(ids):
        if s in assigned:
            continue
        members = [m for m in ids[i + 1:] if m not in assigned and (s, m) in pairs]
        if 1 + len(members) >= min_size:
            for m in [s] + members:
                assigned.add(m)
                out[m] = (s, 1 + len(members))
    return out


def test_greedy_clustering_matches_sequential_sweep(spark):
    texts = ["late payment again this week", "late payment again this month", "payment late again",
             "app crashed at login", "app crashed at the login screen", "the app crashed at login",
             "late payment again this week!", "unrelated words here", "the app crashed"]
    got = {r.id: (r.cluster_seed, r.cluster_size) for r in clustering.cluster_grievances(_complaints(spark, texts)).collect()}
    assert got == sweep_model(texts)


def test_clustering_holds_the_links_of_few_founders_only(spark, monkeypatch):
    texts = ["late payment again", "late payment again!", "zz top", "zz", "", "late payment", "zz top", "x", "", "x", " "] * 2
    held = []
    walk = clustering.greedy_clusters
    monkeypatch.setattr(clustering, "greedy_clusters", lambda links, n: held.append(links.count()) or walk(links, n))
    found = clustering.cluster_grievances(_complaints(spark, texts), founders_at_a_time=1).collect()
    assert {r.id: (r.cluster_seed, r.cluster_size) for r in found} == sweep_model(texts)
    assert max(held) < len(texts)


def test_second_run_creates_nothing(spark):
    texts = ["late payment again", "late payment again!", "late payment again?", "late payment", "zzz"]
    g = _complaints(spark, texts)
    first = clustering.cluster_grievances(g)
    updated = clustering.apply_clusters(g, first)
    assert first.count() > 0
    assert clustering.cluster_grievances(updated).count() == 0


def test_cluster_ids_are_stable(spark):
    texts = ["late payment again", "late payment again!", "late payment again?"]
    a = {r.id: r.cluster_id for r in clustering.cluster_grievances(_complaints(spark, texts)).collect()}
    b = {r.id: r.cluster_id for r in clustering.cluster_grievances(_complaints(spark, texts)).collect()}
    assert a == b and len(set(a.values())) == 1


def test_feed_masks_and_shortens(spark):
    long_text = "é" * 301
    g = table(spark, "grievances", [
        {"id": "g1", "worker_id": "w1", "platform": "P", "category": "C", "description": long_text,
         "status": "Open", "is_anonymous": True, "created_at": dt.datetime(2024, 1, 2)},
        {"id": "g2", "worker_id": "w2", "platform": "P", "category": "C", "description": "e" * 300,
         "status": "Open", "is_anonymous": False, "created_at": dt.datetime(2024, 1, 1)}])
    tags = table(spark, "grievance_tags", [{"id": "t1", "grievance_id": "g1", "tag_name": "x", "created_at": dt.datetime(2024, 1, 3)},
                                          {"id": "t2", "grievance_id": "g1", "tag_name": "x", "created_at": dt.datetime(2024, 1, 3)}])
    comments = table(spark, "grievance_comments", [])
    out = grievances.grievance_feed(g, tags, comments).collect()
    assert [r.id for r in out] == ["g1", "g2"]
    assert out[0].worker_id is None and out[0].description == "é" * 300 + "..."
    assert out[1].description == "e" * 300 and out[1].tags == [] and out[0].tags == ["x", "x"]


def test_trending_tags_null_flag_counts_as_neither(spark):
    tags = table(spark, "grievance_tags", [
        {"id": "1", "grievance_id": "g", "tag_name": "a", "is_advocate_tag": True, "created_at": dt.datetime(2024, 1, 1)},
        {"id": "2", "grievance_id": "g", "tag_name": "b", "is_advocate_tag": False, "created_at": dt.datetime(2024, 1, 1)},
        {"id": "3", "grievance_id": "g", "tag_name": "c", "is_advocate_tag": None, "created_at": dt.datetime(2024, 1, 1)}])
    out = {r.tag_name: r.trend_score for r in grievances.trending_tags(tags).collect()}
    assert out == {"a": 10, "b": 1, "c": 0}


def test_heavy_hitters_bounds(spark):
    names = ["hot"] * 500 + ["warm"] * 60 + [f"rare{i}" for i in range(440)]
    tags = table(spark, "grievance_tags", [{"id": str(i), "grievance_id": "g", "tag_name": n,
                                            "created_at": dt.datetime(2024, 1, 1)} for i, n in enumerate(names)])
    out = {r.tag_name: r.approx_count for r in grievances.trending_tags_approx(tags.repartition(4)).collect()}
    n = len(names)
    assert "hot" in out and "warm" in out
    true = Counter(names)
    assert all(true[k] - n / 200 <= v <= true[k] for k, v in out.items())
    assert all(true[k] > n / 200 for k in out)


@settings(max_examples=12, deadline=None)
@given(st.integers(4, 14), st.floats(0.1, 0.9), st.integers(2, 4), st.randoms(use_true_random=False))
def test_rounds_group_like_a_walk(spark, n, density, min_size, rng):
    links = [(i, j) for i in range(n) for j in range(i + 1, n) if rng.random() < density]
    want = {}
    for i in range(n):
        free = [j for j in range(i + 1, n) if (i, j) in links and j not in want]
        if i not in want and len(free) >= min_size - 1:
            want |= {m: i for m in [i, *free]}
    got = clustering.greedy_clusters(spark.createDataFrame(links, "src int, dst int"), min_size).collect()
    assert {r.id: r.seed for r in got} == want and len(got) == len(want)
