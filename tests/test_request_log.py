"""Requests that act on each other's results, on made-up logs; one batch against many."""

import datetime as dt

from builders import request, shift, table
from gigspark.operators import evidence_writes, jobs
from gigspark.plans import request_log
from gigspark.plans.request_log import apply_request_log_job, resume_request_log_job
from gigspark.sources.schemas import SNAPSHOT_TABLES
from gigspark.sources.tables import read_state

UPLOAD = {"shift_id": "s0001", "content_type": "image/png", "image_url": "a"}
VERIFY, JOB = "/screenshots/{id}/verify", "/jobs/{id}"


def _decide(rid, status, **body):
    return request(rid, VERIFY, {"status": status, **body}, actor="v", path_id="s0001")


def _log():
    return [_decide(1, "Confirmed"), request(2, "/screenshots", UPLOAD), _decide(3, "Flagged"),
            _decide(4, "Flagged", note="n"), _decide(5, "Confirmed"), request(240, "/screenshots", {**UPLOAD, "image_url": "b"}),
            request(241, "/screenshots", {**UPLOAD, "content_type": "text/plain"}), _decide(500, "Confirmed"),
            request(502, "/screenshots", "{"),
            request(10, "/jobs/{id}/apply", {}, actor="u2", path_id="j"), request(11, JOB, {"budget": 9}, method="PATCH", path_id="j"),
            request(12, JOB, None, actor="u2", method="DELETE", path_id="j"), request(300, JOB, None, method="DELETE", path_id="j"),
            request(301, "/jobs/{id}/apply", {}, actor="u2", path_id="j"), request(302, JOB, {"budget": -1}, method="PATCH", path_id="j"),
            request(303, JOB, None, method="DELETE", path_id="j")]


def _job():
    at = dt.datetime(2024, 4, 1)
    return {"id": "j", "owner_id": "u1", "title": "title", "description": "d", "budget": 5.0, "skills": [], "status": "open",
            "created_at": at, "updated_at": at}


def test_evidence_is_judged_as_it_stands(spark):
    outcomes, changed = evidence_writes.settle_evidence(
        table(spark, "screenshots", []), table(spark, "shifts", [shift(1, worker="u1")]), table(spark, "api_requests", _log()))
    assert {r.request_id: (r.reason, r.status_after) for r in outcomes.collect()} == {
        1: ("not found", None), 2: (None, "Pending"), 3: ("note required", "Pending"), 4: (None, "Flagged"),
        5: ("already Flagged", "Flagged"), 240: (None, "Pending"), 241: ("unsupported type", "Pending"),
        500: (None, "Confirmed"), 502: ("invalid body", None)}
    [row] = changed.collect()
    assert (row.image_url, row.status, row.verification_note, row.verifier_id) == ("b", "Confirmed", None, "v")


def test_nothing_reaches_a_deleted_job(spark):
    outcomes, changes = jobs.settle_jobs(table(spark, "api_requests", _log()), table(spark, "jobs", [_job()]),
                                         table(spark, "applications", [{"id": "a", "job_id": "j"}]))
    assert {r.request_id: (r.reason, r.applications_after) for r in outcomes.collect()} == {
        10: (None, 2), 11: (None, 2), 12: ("forbidden", 2), 300: (None, 0), 301: ("not found", 0),
        302: ("invalid body", 0), 303: ("not found", 0)}
    assert [(up.count(), [r.id for r in gone.collect()]) for up, gone in changes.values()] == [(0, ["j"]), (0, ["a"])]


def test_batches_and_restarts_change_nothing(spark, scratch):
    rows = {"shifts": [shift(1, worker="u1")], "jobs": [_job()], "api_requests": _log()}
    for name in [*SNAPSHOT_TABLES, "api_requests"]:
        table(spark, name, rows.get(name, [])).write.parquet(f"{scratch}/in/{name}.parquet")
    whole = apply_request_log_job(spark, f"{scratch}/in", f"{scratch}/whole")
    resume_request_log_job(spark, f"{scratch}/in", f"{scratch}/parts", stop_after=1)
    # An attempt that was cut short before its marker.
    spark.range(1).write.parquet(f"{scratch}/parts/batch=2024042912/attempt=0/outcomes")
    parts = resume_request_log_job(spark, f"{scratch}/in", f"{scratch}/parts")
    assert parts.select("batch").distinct().count() == 2
    assert sorted(map(tuple, parts.drop("batch").collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    for name in ("screenshots", "jobs", "applications", "shifts"):
        one, many = (read_state(spark, f, name).collect()
                     for f in (f"{scratch}/whole/state/{name}", f"{scratch}/parts/batch=2024042912/attempt=1/{name}"))
        assert sorted(one, key=str) == sorted(many, key=str)


def test_few_change_sets_are_merged_however_many_batches():
    for n in range(1, 300):
        base, taken_in = request_log._merged_batches(n)
        held, steps = set(), 0
        while n:  # every batch is read exactly once
            below, _ = request_log._merged_batches(n)
            assert not held & set(range(below + 1, n + 1))
            held |= set(range(below + 1, n + 1))
            n, steps = below, steps + 1
        assert held == set(range(1, max(held) + 1)) and steps <= 9
        covered = {b for i in taken_in for b in range(request_log._merged_batches(i)[0] + 1, i + 1)}
        assert covered == set(range(base + 1, max(held)))
