"""Jobs that start from what another job wrote, on made-up requests."""

import datetime as dt
from decimal import Decimal

from builders import request, shift, table
from gigspark.plans.evidence import shift_history_full_view
from gigspark.plans.nightly import nightly_shift_close
from gigspark.sources.tables import Tables

FORM = {"platform": "P", "shift_date": "2024-04-28", "hours_worked": 8, "gross_earned": 100, "platform_deductions": 90, "net_received": 10}
CSV = "platform,shift_date,hours_worked,gross_earned,platform_deductions\n"


def test_both_sources_count_and_later_jobs_see_them(spark, scratch):
    old = [shift(i, "a", dt.date(2024, 1, 1 + i)) for i in range(9)] + [shift(50, "idle")]
    requests = [request(1, "/shifts", FORM, "a"), request(1, "/shifts", FORM, "a"), request(2, "/shifts", {**FORM, "hours_worked": 0}, "a"),
                request(3, "/shifts/import-csv", CSV + "P,2024-04-01,1,50,10\nP,2024-04-02,1,50,10\nP,never,1,1,1\n", "a", file_name="a.csv"),
                request(4, "/shifts/import-csv", CSV + "P,2024-04-01,1,7,0\n", "new", file_name="b.csv")]
    table(spark, "shifts", old).write.parquet(f"{scratch}/tables/shifts.parquet")
    table(spark, "api_requests", requests).write.parquet(f"{scratch}/tables/api_requests.parquet")
    table(spark, "screenshots", []).write.parquet(f"{scratch}/tables/screenshots.parquet")
    report = {r.worker_id: tuple(r)[1:] for r in nightly_shift_close(spark, f"{scratch}/tables", f"{scratch}/night").collect()}
    # Of the worker's twelve shifts only the one with 90 % deductions stands out.
    assert report == {"a": (1, 2, Decimal("90.00"), 12, Decimal("810.00"), 1), "new": (0, 1, Decimal("7.00"), 1, Decimal("7.00"), 0)}
    after = Tables(spark, f"{scratch}/night")
    assert after.shifts.count() == len(old) + 4 and after.screenshots.count() == 0
    assert shift_history_full_view(spark, f"{scratch}/night").count() == len(old) + 4
    # A second night on top of the first.
    again = nightly_shift_close(spark, f"{scratch}/night", f"{scratch}/second").filter("worker_id = 'a'").first()
    assert again.shifts_count == 15 and Tables(spark, f"{scratch}/second").shifts.count() == len(old) + 8
