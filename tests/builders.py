"""Small hand-built tables for tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from gigspark.sources.schemas import SCHEMAS

T0 = dt.datetime(2024, 4, 1, 8, 0, 0)


def table(spark, name, rows):
    """Rows as dicts (missing keys are null) in the declared schema of ``name``."""
    fields = SCHEMAS[name].fieldNames()
    data = [tuple(r.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(data, SCHEMAS[name])


def shift(i, worker="w1", date=dt.date(2024, 4, 1), hours="8.00", gross="100.00", ded="20.00",
          net=None, platform="Zipride", created=None):
    g, d = Decimal(gross), Decimal(ded)
    return {"id": f"s{i:04d}", "worker_id": worker, "platform": platform, "shift_date": date,
            "hours_worked": Decimal(hours), "gross_earned": g, "platform_deductions": d,
            "net_received": Decimal(net) if net is not None else g - d,
            "created_at": created or (T0 + dt.timedelta(minutes=i))}


def request(rid, route, body, actor="u1", method="POST", path_id=None, minute=None,
            content_type="application/json", file_name=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return {"request_id": rid, "actor_id": actor, "method": method, "route": route, "path_id": path_id,
            "content_type": content_type, "file_name": file_name, "body": text,
            "sent_at": None, "received_at": dt.datetime(2024, 4, 29, 9, 0) + dt.timedelta(minutes=rid if minute is None else minute)}
