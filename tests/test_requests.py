"""Request bodies, CSV uploads and the write operators on made-up request logs."""

import datetime as dt
from decimal import Decimal

from builders import request, shift, table
from gigspark.operators import evidence_writes, jobs, people, shift_ingest
from gigspark.sources import payloads
from gigspark.sources.intake import request_log_intake


def log(spark, rows):
    return table(spark, "api_requests", rows)


def _outcomes(df):
    return {r.request_id: (r.outcome, r.reason) for r in df.collect()}


def test_payload_parsing_rejects_bad_bodies(spark):
    good = {"worker_id": "w", "shifts": [{"id": "a", "shift_date": "2024-01-01", "platform": "P", "hours_worked": 1,
                                          "gross_earned": 10.5, "platform_deductions": 1, "net_received": 9.5}]}
    rows = [request(1, "/anomaly/detect", good),
            request(2, "/anomaly/detect", '{"shifts": [{"shift_date": "2024-01-01"'),  # cut off
            request(3, "/anomaly/detect", {"shifts": []}),
            request(4, "/anomaly/detect", {"shifts": [{**good["shifts"][0], "hours_worked": "1"}]}),
            request(5, "/anomaly/detect", {"shifts": [{**good["shifts"][0], "shift_date": "01/01/2024"}]}),
            request(1, "/anomaly/detect", good)]  # a logged copy
    parsed, rejected = payloads.read_shift_payloads(log(spark, rows))
    out = parsed.collect()
    assert len(out) == 1 and out[0].position == 0 and out[0].id == "a" and out[0].gross_earned == 10.5
    assert sorted(r.request_id for r in rejected.collect()) == [2, 3, 4, 5]


def test_record_shifts_reasons(spark):
    body = {"platform": "P", "shift_date": "2024-04-28", "hours_worked": 8, "gross_earned": 100.005,
            "platform_deductions": 10, "net_received": 90}
    rows = [request(1, "/shifts", body), request(2, "/shifts", {**body, "shift_date": "2024-04-30"}),
            request(3, "/shifts", {**body, "hours_worked": 0}), request(4, "/shifts", {**body, "net_received": None}),
            request(5, "/shifts", {**body, "platform": "x" * 101}), request(6, "/shifts", "not json")]
    outcomes, state = shift_ingest.record_shifts(log(spark, rows))
    o = _outcomes(outcomes)
    assert o == {1: ("accepted", None), 2: ("rejected", "future date"), 3: ("rejected", "constraint"),
                 4: ("rejected", "invalid body"), 5: ("rejected", "constraint"), 6: ("rejected", "invalid body")}
    s = state.collect()
    assert len(s) == 1 and s[0].gross_earned == Decimal("100.01") and s[0].worker_id == "u1"


CSV_OK = ("shift_date,platform,hours_worked,gross_earned,platform_deductions,net_received,tips\r\n"
          "2024-01-05,Zipride,8,100.50,10,,3\r\n"
          "\r\n"
          '"Jan 7, 2024",Zipride,4,80,8,75,1\r\n'
          "03/01/2024,Zipride,4,80,8,,1\r\n"
          "13/01/2024,Zipride,4,80,8,,1\r\n"
          "yesterday,Zipride,4,80,8,,1\r\n"
          "2024-05-01,Zipride,4,80,8,,1\r\n"
          "2024-01-08,Zipride,abc,80,8,,1\r\n"
          "2024-01-08,Zipride,0,80,8,,1\r\n"
          "2024-01-08,Zipride,4,\"80,5\",8,,1\r\n"
          "2024-01-08,Zipride,4,80,-8,,1\r\n"
          "2024-01-08,,4,80,8,,1\r\n")


def test_csv_import_binds_by_header_and_reports_rows(spark):
    rows = [request(1, "/shifts/import-csv", CSV_OK, content_type="text/csv", file_name="week.csv"),
            request(2, "/shifts/import-csv", CSV_OK, content_type="text/csv", file_name="week.CSV"),
            request(3, "/shifts/import-csv", "platform,shift_date\nP,2024-01-01\n", content_type="text/csv",
                    file_name="a.csv")]
    results, report, state = shift_ingest.import_shift_csv(log(spark, rows))
    r1 = {r.row: r for r in results.filter("request_id = 1").collect()}
    assert r1[2].status == "imported" and r1[2].net_received == Decimal("90.50")
    assert r1[3].shift_date == dt.date(2024, 1, 7) and r1[3].net_received == Decimal("75.00")
    assert r1[4].shift_date == dt.date(2024, 3, 1)  # month-first when valid
    assert r1[5].shift_date == dt.date(2024, 1, 13)  # else day-first
    assert r1[12].reason == "missing platform"
    assert r1[6].reason == "invalid date"
    assert r1[7].reason == "Future date"
    assert r1[8].reason == "invalid number" and r1[9].reason == "Invalid hours"
    assert r1[10].reason == "invalid number" and r1[11].reason == "negative amount"
    refused = {r.request_id: r for r in results.filter("status = 'refused'").collect()}
    assert set(refused) == {2, 3} and refused[2].row is None
    rep = {r.request_id: r for r in report.collect()}
    assert rep[1].imported_count == 4 and len(rep[1].errors) == 7
    assert state.count() == 4


def test_csv_quotes_hold_line_ends_and_files_without_rows_are_reported(spark):
    head = "platform,shift_date,hours_worked,gross_earned,platform_deductions,notes\n"
    rows = [request(1, "/shifts/import-csv", head + '"Zip, ""the"" ride",2024-01-05,8,100,10,"late\nshift"\n',
                    content_type="text/csv", file_name="a.csv"),
            request(2, "/shifts/import-csv", head + "P,2024-01-05,8,100,10," + '"' * 100_000 + "\n",
                    content_type="text/csv", file_name="b.csv"),
            request(3, "/shifts/import-csv", head, content_type="text/csv", file_name="c.csv"),
            request(4, "/shifts/import-csv", head, actor=None, content_type="text/csv", file_name="d.csv")]
    results, report, _ = shift_ingest.import_shift_csv(log(spark, rows))
    got = {r.request_id: r for r in results.collect()}
    assert (got[1].status, got[1].platform, got[1].notes) == ("imported", 'Zip, "the" ride', "late\nshift")
    assert got[2].status == "imported" and 3 not in got and got[4].status == "refused"
    assert {r.request_id: (r.imported_count, r.refused) for r in report.collect()} == {
        1: (1, False), 2: (1, False), 3: (0, False), 4: (0, True)}


def test_job_post_with_null_skills_is_invalid(spark):
    body = {"title": "Night courier", "description": "Deliver parcels at night in town", "budget": 50}
    rows = [request(1, "/jobs/", body), request(2, "/jobs/", {**body, "skills": None}),
            request(3, "/jobs/", {**body, "skills": ["van"]})]
    outcomes, new = jobs.post_jobs(log(spark, rows))
    assert _outcomes(outcomes) == {1: ("accepted", None), 2: ("rejected", "invalid body"), 3: ("accepted", None)}
    assert sorted(r.skills for r in new.collect()) == [[], ["van"]]


def test_upsert_screenshots_insert_replace_and_last_wins(spark):
    shifts = table(spark, "shifts", [shift(1, worker="u1"), shift(2, worker="u1"), shift(3, worker="u2")])
    shots = table(spark, "screenshots", [{"id": "x", "shift_id": "s0001", "verifier_id": "v", "image_url": "old",
                                          "status": "Confirmed", "verification_note": "ok",
                                          "verified_at": dt.datetime(2024, 4, 2), "created_at": dt.datetime(2024, 4, 1)}])
    b = {"content_type": "image/png", "image_url": "new"}
    rows = [request(1, "/screenshots", {**b, "shift_id": "s0001"}),
            request(2, "/screenshots", {**b, "shift_id": "s0002"}),
            request(3, "/screenshots", {**b, "shift_id": "s0002", "image_url": "newer"}),
            request(4, "/screenshots", {**b, "shift_id": "s0003"}),
            request(5, "/screenshots", {**b, "shift_id": "s0001", "content_type": "image/gif"}),
            request(6, "/screenshots", {"shift_id": "s0001"})]
    outcomes, state = evidence_writes.upsert_screenshots(shots, shifts, log(spark, rows))
    assert _outcomes(outcomes) == {1: ("accepted", None), 2: ("accepted", None), 3: ("accepted", None),
                                   4: ("rejected", "denied"), 5: ("rejected", "unsupported type"),
                                   6: ("rejected", "invalid body")}
    s = {r.shift_id: r for r in state.collect()}
    assert s["s0001"].status == "Pending" and s["s0001"].image_url == "new" and s["s0001"].verifier_id == "v"
    assert s["s0002"].image_url == "newer" and s["s0002"].status == "Pending"


def test_verifications_first_valid_wins(spark):
    shots = table(spark, "screenshots", [
        {"id": "a", "shift_id": "s1", "image_url": "u", "status": "Pending", "created_at": dt.datetime(2024, 4, 1)},
        {"id": "b", "shift_id": "s2", "image_url": "u", "status": "Confirmed", "created_at": dt.datetime(2024, 4, 1)}])
    r = "/screenshots/{id}/verify"
    rows = [request(1, r, {"status": "Flagged", "note": ""}, path_id="s1", actor="v1"),
            request(2, r, {"status": "Flagged", "note": " "}, path_id="s1", actor="v1"),
            request(3, r, {"status": "Confirmed"}, path_id="s1", actor="v2"),
            request(4, r, {"status": "Confirmed"}, path_id="s2"),
            request(5, r, {"status": "Approved"}, path_id="s1"),
            request(6, r, {"status": "Confirmed"}, path_id="nope")]
    outcomes, state = evidence_writes.apply_verifications(shots, log(spark, rows))
    assert _outcomes(outcomes) == {1: ("rejected", "note required"), 2: ("accepted", None),
                                   3: ("rejected", "already Flagged"), 4: ("rejected", "already Confirmed"),
                                   5: ("rejected", "invalid status"), 6: ("rejected", "not found")}
    a = [x for x in state.collect() if x.id == "a"][0]
    assert a.status == "Flagged" and a.verifier_id == "v1" and a.verification_note == " "


def test_register_users_email_taken_in_batch(spark):
    users = table(spark, "users", [{"id": "u0", "email": "a@example.test", "full_name": "A", "created_at": dt.datetime(2024, 1, 1)}])
    roles = table(spark, "roles", [{"id": "1", "name": "Worker"}, {"id": "2", "name": "Verifier"}, {"id": "3", "name": "Advocate"}])
    b = {"password": "made-up-for-test", "full_name": "B", "role": "Worker"}
    rows = [request(1, "/auth/register", {**b, "email": "a@example.test"}, actor=None),
            request(2, "/auth/register", {**b, "email": "b@example.test", "role": "Boss"}, actor=None),
            request(3, "/auth/register", {**b, "email": "b@example.test"}, actor=None),
            request(4, "/auth/register", {**b, "email": "b@example.test"}, actor=None),
            request(5, "/auth/register", {**b, "email": "B@example.test"}, actor=None),
            request(6, "/auth/register", {"email": "c@example.test"}, actor=None)]
    outcomes, new_users, links = people.register_users(log(spark, rows), users, roles)
    assert _outcomes(outcomes) == {1: ("rejected", "email taken"), 2: ("rejected", "invalid role"),
                                   3: ("accepted", None), 4: ("rejected", "email taken"),
                                   5: ("accepted", None), 6: ("rejected", "invalid body")}
    assert new_users.count() == 2 and links.count() == 2
    assert "password" not in new_users.columns


def test_patch_users_absent_keeps_null_clears(spark):
    users = table(spark, "users", [{"id": "u1", "email": "e", "full_name": "Old", "phone": "1", "city_zone": "Z",
                                    "created_at": dt.datetime(2024, 1, 1)}])
    rows = [request(1, "/auth/me", {"phone": None}), request(2, "/auth/me", {"city_zone": "Y", "email": "ignored"}),
            request(3, "/auth/me", {"full_name": None}), request(4, "/auth/me", {"phone": "2"}, actor="ghost")]
    outcomes, touched, state = people.patch_users(log(spark, rows), users)
    assert _outcomes(outcomes)[3] == ("rejected", "invalid body") and _outcomes(outcomes)[4] == ("rejected", "not found")
    t = touched.collect()[0]
    assert (t.full_name, t.phone, t.city_zone) == ("Old", None, "Y")
    assert state.collect()[0].email == "e"


def test_profiles_created_with_defaults(spark):
    rows = [request(1, "/users/me", {"bio": "hi"}), request(2, "/users/me", {"skills": None}),
            request(3, "/users/me", {"skills": ["a", "a"]})]
    outcomes, touched, state = people.upsert_profiles(log(spark, rows), table(spark, "user_profiles", []))
    assert _outcomes(outcomes)[2] == ("rejected", "invalid body")
    p = touched.collect()[0]
    assert p.bio == "hi" and p.skills == ["a", "a"] and p.jobs_completed == 0 and p.rating == 0.0
    assert p.updated_at == dt.datetime(2024, 4, 29, 9, 3)


def test_jobs_delete_then_not_found_and_apply_rules(spark):
    j = table(spark, "jobs", [{"id": "j1", "owner_id": "o", "title": "Title", "description": "d" * 20, "budget": 5.0,
                               "skills": [], "status": "closed", "created_at": dt.datetime(2024, 1, 1),
                               "updated_at": dt.datetime(2024, 1, 1)}])
    apps = table(spark, "applications", [{"id": "a1", "job_id": "j1", "applicant_id": "x", "status": "pending",
                                          "applied_at": dt.datetime(2024, 1, 2)}])
    rows = [request(1, "/jobs/{id}", None, actor="x", method="DELETE", path_id="j1"),
            request(2, "/jobs/{id}", None, actor="o", method="DELETE", path_id="j1"),
            request(3, "/jobs/{id}", None, actor="o", method="DELETE", path_id="j1")]
    outcomes, new_jobs, new_apps = jobs.delete_jobs(log(spark, rows), j, apps)
    got = {r.request_id: (r.outcome, r.reason, r.removed_applications) for r in outcomes.collect()}
    assert got == {1: ("rejected", "forbidden", 0), 2: ("accepted", None, 1), 3: ("rejected", "not found", 0)}
    assert new_jobs.count() == 0 and new_apps.count() == 0
    rows = [request(1, "/jobs/{id}/apply", {"proposed_rate": 0}, actor="x", path_id="j1"),
            request(2, "/jobs/{id}/apply", {}, actor="o", path_id="j1"),
            request(3, "/jobs/{id}/apply", {"proposed_rate": None}, actor="x", path_id="j1"),
            request(4, "/jobs/{id}/apply", {"cover_letter": "hi"}, actor="x", path_id="j1")]
    outcomes, new_apps = jobs.apply_to_jobs(log(spark, rows), j)
    assert _outcomes(outcomes) == {1: ("rejected", "invalid body"), 2: ("rejected", "own job"),
                                   3: ("accepted", None), 4: ("accepted", None)}
    assert new_apps.count() == 2


def test_intake_ranks_and_flags_bodies(spark):
    rows = [request(2, "/jobs/{id}", "", method="DELETE", minute=1), request(1, "/auth/me", "[1]", minute=1),
            request(3, "/shifts/import-csv", "", content_type="text/csv", minute=0),
            request(3, "/shifts/import-csv", "", content_type="text/csv", minute=0)]
    out = {r.request_id: r for r in request_log_intake(log(spark, rows)).collect()}
    assert [out[i].seq for i in (3, 1, 2)] == [1, 2, 3]
    assert (out[1].body_ok, out[2].body_ok, out[3].body_ok) == (False, True, False)


def test_added_rows_extend_the_base_table(spark, sf01, scratch):
    from gigspark.plans import requests as pr
    from gigspark.sources.tables import Tables, read_state
    outcomes = pr.record_shifts_job(spark, sf01, out_dir=scratch)
    accepted = outcomes.filter("outcome = 'accepted'").count()
    state = read_state(spark, f"{scratch}/shifts", "shifts")
    assert state.count() == Tables(spark, sf01).shifts.count() + accepted
    assert state.columns == Tables(spark, sf01).shifts.columns


def test_csv_files_from_storage(spark, scratch):
    # Made-up upload files in a worker_id= folder layout.
    import os
    d = f"{scratch}/uploads/worker_id=w42"
    os.makedirs(d)
    with open(f"{d}/week.csv", "w") as f:
        f.write("platform,shift_date,hours_worked,gross_earned,platform_deductions\nZipride,2024-04-01,4,50,5\n")
    with open(f"{d}/notes.txt", "w") as f:
        f.write("platform,shift_date,hours_worked,gross_earned,platform_deductions\n")
    uploads = shift_ingest.shift_csv_uploads(spark, f"{scratch}/uploads", as_of="2024-04-29 12:00:00")
    results, report, new = shift_ingest.import_shift_csv(uploads)
    got = sorted((r.status, r.worker_id) for r in results.collect())
    assert got == [("imported", "w42"), ("refused", "w42")]
    assert new.collect()[0].net_received == Decimal("45.00")


def test_change_sets_merge_with_the_base(spark, sf01, scratch):
    from gigspark.operators import evidence_writes, jobs as jobs_ops
    from gigspark.plans import requests as pr
    from gigspark.sources.tables import Tables, read_state
    t = Tables(spark, sf01)
    pr.upsert_screenshots_job(spark, sf01, out_dir=f"{scratch}/u")
    _, full = evidence_writes.upsert_screenshots(t.screenshots, t.shifts, t.api_requests)
    merged = read_state(spark, f"{scratch}/u/screenshots", "screenshots")
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    pr.delete_jobs_job(spark, sf01, out_dir=f"{scratch}/d")
    _, j, apps = jobs_ops.delete_jobs(t.api_requests, t.jobs, t.applications)
    assert read_state(spark, f"{scratch}/d/jobs", "jobs").exceptAll(j).count() == 0
    assert read_state(spark, f"{scratch}/d/applications", "applications").count() == apps.count()


def test_decision_and_patch_change_sets(spark, sf01, scratch):
    from gigspark.operators import evidence_writes
    from gigspark.plans import requests as pr
    from gigspark.sources.tables import Tables, read_state
    t = Tables(spark, sf01)
    pr.apply_verifications_job(spark, sf01, out_dir=f"{scratch}/v")
    _, full = evidence_writes.apply_verifications(t.screenshots, t.api_requests)
    merged = read_state(spark, f"{scratch}/v/screenshots", "screenshots")
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    pr.patch_users_job(spark, sf01, out_dir=f"{scratch}/p")
    _, _, users = people.patch_users(t.api_requests, t.users)
    merged = read_state(spark, f"{scratch}/p/users", "users")
    assert merged.exceptAll(users).count() == 0 and users.exceptAll(merged).count() == 0


def test_shift_without_a_caller_breaks_a_constraint(spark):
    body = {"platform": "P", "shift_date": "2024-04-28", "hours_worked": 8, "gross_earned": 1, "platform_deductions": 0, "net_received": 1}
    rows = [request(1, "/shifts", body, actor=None), request(2, "/shifts", {**body, "shift_date": "2024-05-01"}, actor=None)]
    outcomes, _ = shift_ingest.record_shifts(log(spark, rows))
    assert _outcomes(outcomes) == {1: ("rejected", "constraint"), 2: ("rejected", "future date")}


def test_job_patches(spark):
    T = dt.datetime(2024, 1, 1)
    old = [{"id": i, "owner_id": "u1", "title": "Old title", "description": "old", "budget": 5.0, "skills": ["a"], "status": "open",
            "created_at": T, "updated_at": T} for i in ("j1", "j2", "j3")]
    bodies = [("j1", {"title": "New title", "budget": 9}, "u1"), ("j1", {"title": "Last title", "other": 1}, "u1"),
              ("j1", {"title": "Stolen"}, "u2"), ("j2", {"title": "Four"}, "u1"), ("j2", {"budget": 0}, "u1"),
              ("j2", {"skills": None}, "u1"), ("j2", "{", "u1"), ("none", {"status": "closed"}, "u1"),
              ("j3", {"skills": ["b", "b"], "status": "odd"}, "u1")]
    rows = [request(i, "/jobs/{id}", b, actor, "PATCH", job) for i, (job, b, actor) in enumerate(bodies, 1)]
    outcomes, changed, _ = jobs.patch_jobs(log(spark, rows), table(spark, "jobs", old))
    assert {i: r for i, (_, r) in _outcomes(outcomes).items()} == {
        1: None, 2: None, 3: "forbidden", 4: "invalid body", 5: "invalid body", 6: "invalid body", 7: "invalid body", 8: "not found", 9: None}
    got = {r.id: (r.title, r.description, r.budget, r.skills, r.status, r.updated_at.minute) for r in changed.collect()}
    assert got == {"j1": ("Last title", "old", 9.0, ["a"], "open", 2), "j3": ("Old title", "old", 5.0, ["b", "b"], "odd", 9)}
