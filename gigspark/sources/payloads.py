"""Posted anomaly-scoring bodies ``{worker_id?, shifts: [...]}`` as typed shift rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigspark.sources.requests import J, requests_of

ROUTE = "/anomaly/detect"
REQUIRED_NUMBERS = ("hours_worked", "gross_earned", "platform_deductions", "net_received")


def _element_ok(e: Column) -> Column:
    def typ(k):
        return F.schema_of_variant(F.variant_get(e, f"$.{k}", "variant"))
    date_txt = F.variant_get(e, "$.shift_date", "string")
    date_ok = (F.coalesce(typ("shift_date") == "STRING", F.lit(False))
               & date_txt.rlike(r"^\d{4}-\d{2}-\d{2}$")
               & F.try_to_date(date_txt, "yyyy-MM-dd").isNotNull())
    ok = date_ok & F.coalesce(typ("platform") == "STRING", F.lit(False))
    for k in REQUIRED_NUMBERS:
        ok = ok & F.coalesce(typ(k).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"),
                             F.lit(False))
    id_type = typ("id")
    id_ok = id_type.isNull() | (id_type == "STRING") | (id_type == "VOID")
    return F.coalesce(ok & id_ok, F.lit(False))


def parse_payloads(api_requests: DataFrame) -> DataFrame:
    """Every request of the scoring route with ``ok`` (body accepted), ``worker_id`` and
    ``items`` (the shifts array as variants)."""
    reqs = requests_of(api_requests, ROUTE)
    items = J.array("shifts")
    wid_t = J.type_of("worker_id")
    wid_ok = wid_t.isNull() | (wid_t == "STRING") | (wid_t == "VOID")
    ok = (J.is_object() & J.is_array("shifts") & (F.size(items) > 0)
          & F.forall(items, _element_ok) & wid_ok)
    return reqs.select("request_id", "arrival", F.coalesce(ok, F.lit(False)).alias("ok"),
                       J.str("worker_id").alias("worker_id"), items.alias("items"))


def read_shift_payloads(api_requests: DataFrame, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Accepted bodies as one typed row per array element (with its 0-based position), and the
    rejected request ids apart. ``parsed`` reuses an earlier ``parse_payloads`` result."""
    parsed = parsed if parsed is not None else parse_payloads(api_requests)
    rows = (parsed.filter("ok")
            .select("request_id", "worker_id", F.posexplode("items").alias("position", "e"))
            .select("request_id", "worker_id", F.col("position").cast("int"),
                    F.variant_get("e", "$.id", "string").alias("id"),
                    F.to_date(F.variant_get("e", "$.shift_date", "string")).alias("shift_date"),
                    F.variant_get("e", "$.platform", "string").alias("platform"),
                    *[F.variant_get("e", f"$.{k}", "double").alias(k) for k in REQUIRED_NUMBERS]))
    rejected = parsed.filter(~F.col("ok")).select("request_id", F.lit("invalid body").alias("reason"))
    return rows, rejected
