"""Matching, category suggestions, data export and ranks on made-up rows."""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from builders import shift, table
from gigspark.functions.common import global_rank
from gigspark.operators import categories, data_export, evidence, grievances, matching
from gigspark.sources.tables import Tables

T = dt.datetime(2024, 1, 1)


def brute_matches(jobs, profiles, applications, top):
    def plain(skills):
        return {s.strip().lower() for s in skills if s and s.strip()}

    out = {}
    for job in jobs:
        barred = {job["owner_id"]} | {a["applicant_id"] for a in applications if a["job_id"] == job["id"]}
        found = sorted((-len(shared), -p["rating"], p["id"]) for p in profiles if p["id"] not in barred
                       for shared in [plain(job["skills"]) & plain(p["skills"])] if shared)
        if job["status"] == "open":
            out |= {(job["id"], i): (w, -n, -r) for i, (n, r, w) in enumerate(found[:top], 1)}
    return out


def test_matches_equal_brute_force(spark):
    rng = random.Random(2)
    skills = ["Driving", " driving ", "cook", "COOK", "paint", "weld", None, " ", "sew"]
    # Most workers drive, and one job has very many applicants.
    profiles = [{"id": f"w{i:03d}", "skills": ["driving"] * (rng.random() < 0.8) + rng.choices(skills, k=rng.randint(0, 3)),
                 "rating": rng.randint(0, 20) / 4} for i in range(120)]
    jobs = [{"id": f"j{i}", "owner_id": f"w{i:03d}", "skills": rng.choices(skills, k=rng.randint(0, 4)),
             "status": "closed" if i == 5 else "open"} for i in range(25)] + [{"id": "busy", "owner_id": None, "skills": ["driving", "cook"], "status": "open"}]
    applications = [{"id": f"a{i}", "job_id": "busy", "applicant_id": f"w{i:03d}"} for i in range(0, 120, 2)]
    applications += [{"id": f"b{i}", "job_id": f"j{i % 25}", "applicant_id": f"w{i * 7 % 120:03d}"} for i in range(60)]
    for top in (3, 10):
        got = matching.match_workers_to_jobs(table(spark, "jobs", jobs), table(spark, "user_profiles", profiles),
                                             table(spark, "applications", applications), top).collect()
        assert {(r.job_id, r.rank): (r.worker_id, len(r.shared_skills), r.rating) for r in got} == brute_matches(jobs, profiles, applications, top)
    drives = next(r for r in got if r.job_id == "busy" and r.rank == 1)
    assert drives.shared_skills == ["cook", "driving"]


def test_categories_are_suggested_from_the_text_alone(spark, data_root):
    g = Tables(spark, f"{data_root}/sf0.01").grievances
    got = categories.categorize_grievances(g).checkpoint()
    assert got.count() == g.filter("created_at > '2024-03-30 12:00:00'").count()
    right = got.filter("filed_category = suggested_category").count()
    assert right >= 0.85 * got.count()
    shuffled = g.withColumn("category", F.when(F.col("created_at") > "2024-03-30 12:00:00", "Other").otherwise(F.col("category")))
    again = categories.categorize_grievances(shuffled)
    assert again.select("id", "suggested_category").exceptAll(got.select("id", "suggested_category")).isEmpty()


def test_categories_without_words_or_teachers(spark):
    old = [("a", " Late  PAY", "money is late"), ("b", "late pay", "late money"), ("c", "Safety", "unsafe area")]
    new = [("d", "x", "an UNSAFE street"), ("e", "x", "12345 !"), ("f", None, None)]
    rows = [{"id": i, "category": c, "description": d, "created_at": T} for i, c, d in old]
    rows += [{"id": i, "category": c, "description": d, "created_at": dt.datetime(2024, 4, 20)} for i, c, d in new]
    got = {r.id: r.suggested_category for r in categories.categorize_grievances(table(spark, "grievances", rows)).collect()}
    assert got == {"d": "safety", "e": "late pay", "f": "late pay"}
    alone = categories.categorize_grievances(table(spark, "grievances", rows[3:])).collect()
    assert [r.suggested_category for r in alone] == [None] * 3


def test_export_holds_each_users_records(spark, scratch):
    t = {n: table(spark, n, []) for n in [*data_export.OWNER, *data_export.OWNED_THROUGH]}
    t["users"] = table(spark, "users", [{"id": u, "email": f"{u}@x", "full_name": "N", "created_at": T} for u in ("a", "b")])
    t["user_roles"] = table(spark, "user_roles", [{"user_id": "a", "role_id": "r"}] * 2)
    t["shifts"] = table(spark, "shifts", [shift(1, "a", gross="10.50"), shift(2, "ghost")])
    t["screenshots"] = table(spark, "screenshots", [{"id": f"p{i}", "shift_id": f"s000{i}", "verifier_id": "b", "status": "Pending"} for i in (1, 2)])
    t["grievances"] = table(spark, "grievances", [{"id": "g", "worker_id": "a", "is_anonymous": True}])
    t["grievance_tags"] = table(spark, "grievance_tags", [{"id": "t", "grievance_id": "g", "created_at": dt.datetime(2024, 1, 2, 3, 4, 5, 678901)}])
    t["grievance_comments"] = table(spark, "grievance_comments", [{"id": "c", "grievance_id": "g", "worker_id": "b"}])
    t["jobs"] = table(spark, "jobs", [{"id": "j", "owner_id": "a"}])
    t["applications"] = table(spark, "applications", [{"id": "q", "job_id": "j", "applicant_id": "b"}])
    data_export.write_export(data_export.user_records(t), f"{scratch}/all")
    got = {(r.user_id, r.table_name, r.row_id): json.loads(r.record, parse_float=Decimal) for r in spark.read.parquet(f"{scratch}/all").collect()}
    assert set(got) == {("a", "users", "a"), ("b", "users", "b"), ("a", "user_roles", "r"), ("a", "shifts", "s0001"), ("a", "screenshots", "p1"),
                        ("a", "grievances", "g"), ("a", "grievance_tags", "t"), ("b", "grievance_comments", "c"), ("a", "jobs", "j"), ("b", "applications", "q")}
    assert "verifier_id" not in got["a", "screenshots", "p1"] and got["a", "screenshots", "p1"]["verified_at"] is None
    assert got["a", "shifts", "s0001"]["gross_earned"] == Decimal("10.50") and got["a", "shifts", "s0001"]["notes"] is None
    assert dt.datetime.fromisoformat(got["a", "grievance_tags", "t"]["created_at"]) == dt.datetime(2024, 1, 2, 3, 4, 5, 678901, dt.timezone.utc)
    asked = spark.createDataFrame([("b",), ("ghost",)], "id string")
    assert {r.user_id for r in data_export.user_records(t, asked).collect()} == {"b"}
    data_export.hand_over(spark, f"{scratch}/all", "b", f"{scratch}/b")
    assert {json.loads(r.value)["row_id"] for r in spark.read.text(f"{scratch}/b").collect()} == {"b", "c", "q"}


def test_ranks_over_many_ranges(spark):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, None]), i) for i in range(3000)]
    rng.shuffle(rows)
    got = global_rank(spark.createDataFrame(rows, "a int, id int").repartition(7), ["a", "id"]).collect()
    want = {r: i for i, r in enumerate(sorted(rows, key=lambda r: (r[0] or 0, r[1])), 1)}
    assert {(r.a, r.id): r.seq for r in got} == want
    assert global_rank(spark.createDataFrame([], "a int, id int"), ["a", "id"]).count() == 0


def test_pending_queue_pages(spark):
    shifts = table(spark, "shifts", [shift(i) for i in range(6)])
    shots = [{"id": f"p{i}", "shift_id": f"s000{i}", "image_url": "u", "status": "Confirmed" if i == 2 else "Pending",
              "created_at": T - dt.timedelta(days=i // 2)} for i in range(6)] + [{"id": "lost", "shift_id": "gone", "status": "Pending", "created_at": dt.datetime(2020, 1, 1)}]
    page = evidence.pending_queue(table(spark, "screenshots", shots), shifts, limit=3, offset=1).collect()
    assert sorted((r.position, r.id, r.shift.id, r.shift.platform) for r in page) == [
        (2, "p5", "s0005", "Zipride"), (3, "p3", "s0003", "Zipride"), (4, "p0", "s0000", "Zipride")]
    assert {r.total_pending for r in page} == {6}


def test_complaint_detail(spark):
    complaints = [{"id": "a", "worker_id": "author", "platform": "P", "category": "C", "description": "long " * 90, "is_anonymous": True, "cluster_id": "k", "created_at": T},
                  {"id": "b", "worker_id": "author", "platform": "P", "category": "C", "is_anonymous": False, "cluster_id": "k", "created_at": T},
                  {"id": "c", "worker_id": "author", "platform": "P", "category": "C", "is_anonymous": False, "created_at": T}]
    comments = [{"id": f"c{i:02d}", "grievance_id": "a", "worker_id": "author" if i % 2 else "other", "comment_text": str(i), "created_at": T + dt.timedelta(minutes=i // 2)} for i in range(25)]
    tags = [{"id": str(i), "grievance_id": "a", "tag_name": n, "created_at": T} for i, n in enumerate(["x", "x", "y"])]
    made = table(spark, "grievances", complaints), table(spark, "grievance_tags", tags), table(spark, "grievance_comments", comments)
    got = {r.id: r for r in grievances.grievance_detail(*made).collect()}
    a = got["a"]
    assert a.worker_id is None and a.description == "long " * 90 and sorted(t.tag_name for t in a.tags) == ["x", "x", "y"]
    assert [(c.id, c.worker_id) for c in a.comments] == [(f"c{i:02d}", None if i % 2 else "other") for i in range(20)] and a.comment_count == 25
    assert tuple(a.cluster_info) == (2, "P", "C")
    assert got["b"].worker_id == "author" and got["b"].comments == [] and got["b"].comment_count == 0 and got["c"].cluster_info is None
    assert grievances.grievance_detail(*made, ids=["b"]).first().cluster_info.total_in_cluster == 2
