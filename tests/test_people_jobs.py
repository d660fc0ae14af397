"""User, profile and job reads, erasure and the data-quality checks (made-up rows)."""

import datetime as dt

import pytest

from builders import shift, table
from gigspark.operators import jobs, people, quality
from gigspark.sources.tables import Tables


def _users(spark, ids):
    return table(spark, "users", [{"id": i, "email": f"{i}@example.test", "full_name": i.upper(),
                                   "created_at": dt.datetime(2024, 1, 1)} for i in ids])


def test_users_with_role_and_lookup(spark):
    users = _users(spark, ["a", "b"])
    roles = table(spark, "roles", [{"id": "1", "name": "Worker"}, {"id": "2", "name": "Advocate"}])
    links = table(spark, "user_roles", [{"user_id": "a", "role_id": "1"}, {"user_id": "a", "role_id": "2"},
                                        {"user_id": "a", "role_id": "9"}])
    wr = {r.id: r for r in people.users_with_role(users, links, roles).collect()}
    assert wr["a"].roles == ["Advocate", "Worker"] and wr["a"].role == "Advocate"
    assert wr["b"].roles == [] and wr["b"].role is None
    keys = spark.createDataFrame([("a",), ("a",), ("zz",)], "key string")
    out = {r.lookup_key: r for r in people.lookup_users(people.users_with_role(users, links, roles), keys).collect()}
    assert out["a"].found and out["a"].email is None and not out["zz"].found
    full = people.lookup_users(people.users_with_role(users, links, roles), keys, basic=False).collect()
    assert {r.email for r in full if r.found} == {"a@example.test"}


def test_erase_users_cascades(spark):
    users = _users(spark, ["a", "b"])
    t = {"users": users,
         "user_roles": table(spark, "user_roles", [{"user_id": "a", "role_id": "1"}, {"user_id": "b", "role_id": "1"}]),
         "shifts": table(spark, "shifts", [shift(1, worker="a"), shift(2, worker="b")]),
         "screenshots": table(spark, "screenshots", [
             {"id": "x", "shift_id": "s0001", "image_url": "u", "status": "Pending", "created_at": dt.datetime(2024, 1, 1)},
             {"id": "y", "shift_id": "s0002", "verifier_id": "a", "image_url": "u", "status": "Confirmed",
              "created_at": dt.datetime(2024, 1, 1)}]),
         "grievances": table(spark, "grievances", [{"id": "g", "worker_id": "a", "platform": "P", "category": "C",
                                                    "description": "d", "status": "Open", "is_anonymous": False,
                                                    "created_at": dt.datetime(2024, 1, 1)}]),
         "grievance_tags": table(spark, "grievance_tags", [{"id": "t", "grievance_id": "g", "tag_name": "x",
                                                            "created_at": dt.datetime(2024, 1, 1)}]),
         "grievance_comments": table(spark, "grievance_comments", [
             {"id": "c1", "grievance_id": "g", "worker_id": "b", "comment_text": "x", "created_at": dt.datetime(2024, 1, 1)},
             {"id": "c2", "grievance_id": "h", "worker_id": "a", "comment_text": "x", "created_at": dt.datetime(2024, 1, 1)}])}
    counts, new = people.erase_users(t, spark.createDataFrame([("a",)], "id string"))
    c = {r.table_name: (r.removed_rows, r.nulled_rows) for r in counts.collect()}
    assert c == {"users": (1, 0), "user_roles": (1, 0), "shifts": (1, 0), "screenshots": (1, 1),
                 "grievances": (1, 0), "grievance_tags": (1, 0), "grievance_comments": (2, 0)}
    assert [r.verifier_id for r in new["screenshots"].collect()] == [None]


def test_browse_jobs_validates_and_pages(spark):
    j = table(spark, "jobs", [{"id": f"j{i}", "owner_id": "o", "title": "t" * 5, "description": "d", "budget": 1.0,
                               "skills": [], "status": "open", "created_at": dt.datetime(2024, 1, 1 + i % 2),
                               "updated_at": dt.datetime(2024, 1, 1)} for i in range(5)])
    page = jobs.browse_jobs(j, skip=1, limit=2).collect()
    assert [(r.position, r.id) for r in page] == [(2, "j3"), (3, "j0")]
    with pytest.raises(ValueError):
        jobs.browse_jobs(j, limit=101)


def test_list_applicants_only_for_owner(spark):
    j = table(spark, "jobs", [{"id": "j1", "owner_id": "o", "title": "t" * 5, "description": "d", "budget": 1.0,
                               "skills": [], "status": "open", "created_at": dt.datetime(2024, 1, 1),
                               "updated_at": dt.datetime(2024, 1, 1)}])
    apps = table(spark, "applications", [{"id": "a1", "job_id": "j1", "applicant_id": "x", "status": "pending",
                                          "applied_at": dt.datetime(2024, 1, 2)}] * 1)
    req = spark.createDataFrame([("j1", "o"), ("j1", "x"), ("j9", "o")], "job_id string, actor_id string")
    assert [r.id for r in jobs.list_applicants(apps, j, req).collect()] == ["a1"]


def test_load_tables_counts(spark, odd):
    out = {r.table_name: r for r in quality.load_tables(spark, odd, register=False).collect()}
    assert set(out) >= {"users", "shifts", "api_requests"}
    assert all(r.row_count >= r.null_key_rows + r.duplicate_key_rows for r in out.values())


def test_check_constraints_finds_made_up_violations(spark):
    t = {n: table(spark, n, []) for n in quality.CHECKED_TABLES}
    t["users"] = _users(spark, ["a"])
    t["shifts"] = table(spark, "shifts", [shift(1, worker="a", hours="0.00"), shift(2, worker="ghost", ded="-1.00"),
                                          {**shift(3, worker="a"), "platform": "p" * 101}])
    t["screenshots"] = table(spark, "screenshots", [
        {"id": "x", "shift_id": "s0001", "image_url": "u", "status": "Done", "created_at": dt.datetime(2024, 1, 1)},
        {"id": "x", "shift_id": "s0001", "image_url": "u", "status": "Pending", "created_at": dt.datetime(2024, 1, 1)}])
    v = {(r.table_name, r.row_id, r.rule, r.column_name) for r in quality.check_constraints(t).collect()}
    assert ("shifts", "s0001", "hours_positive", "hours_worked") in v
    assert ("shifts", "s0002", "money_nonnegative", "platform_deductions") in v
    assert ("shifts", "s0002", "foreign_key", "worker_id") in v
    assert ("shifts", "s0003", "length", "platform") in v
    assert ("screenshots", "x", "status_values", "status") in v
    assert ("screenshots", "x", "unique_key", "id") in v and ("screenshots", "x", "unique_key", "shift_id") in v


def test_one_bad_role_link_leaves_the_others_clean(spark):
    t = {n: table(spark, n, []) for n in quality.CHECKED_TABLES}
    t["users"] = _users(spark, ["a", "b"])
    t["roles"] = table(spark, "roles", [{"id": "r1", "name": "Worker"}, {"id": "r2", "name": "Verifier"}])
    links = [("a", "r1"), ("a", "gone"), ("a", None), ("b", "r2"), ("b", "r2"), ("b", "r1")]
    t["user_roles"] = table(spark, "user_roles", [{"user_id": u, "role_id": r} for u, r in links])
    marked = quality.mark_violations(t, quality.constraint_breaches(t))["user_roles"].collect()
    assert {(r.user_id, r.role_id): r.violations for r in marked} == {
        ("a", "r1"): None, ("a", "gone"): ["foreign_key:role_id"], ("a", None): ["not_null:role_id"],
        ("b", "r2"): ["unique_key:user_id,role_id"], ("b", "r1"): None}
    assert len(marked) == len(links)


def test_tables_schema_mismatch_fails(spark, scratch):
    spark.createDataFrame([(1,)], "id int").write.parquet(f"{scratch}/roles.parquet")
    from gigspark.sources.tables import SchemaMismatch
    with pytest.raises(SchemaMismatch):
        Tables(spark, scratch).roles


def test_erasure_change_sets_match_full_erasure(spark, sf01, scratch):
    from pyspark.sql import functions as F
    from gigspark.plans import people as pp
    from gigspark.sources.tables import read_state
    t = Tables(spark, sf01)
    ids = t.users.join(t.user_roles.select(F.col("user_id").alias("id")), "id", "left_anti").select("id")
    names = ["users", "user_roles", "shifts", "screenshots", "grievances", "grievance_tags", "grievance_comments"]
    counts, new = people.erase_users({n: t[n] for n in names}, ids)
    got = {r.table_name: (r.removed_rows, r.nulled_rows) for r in pp.erase_users_job(spark, sf01, out_dir=scratch).collect()}
    assert got == {r.table_name: (r.removed_rows, r.nulled_rows) for r in counts.collect()}
    for n in names:
        merged = read_state(spark, f"{scratch}/{n}", n)
        assert merged.exceptAll(new[n]).count() == 0 and new[n].exceptAll(merged).count() == 0
