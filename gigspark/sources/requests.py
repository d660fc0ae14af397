"""The raw request log as typed, de-duplicated requests with parsed JSON bodies.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which keeps JSON types:
an absent key and an explicit null are told apart, and a number sent as text is a wrong type.
All checks are column expressions, so validation runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def arrival(prefix: str = "") -> Column:
    """Arrival order of requests: received_at, ties by request_id."""
    return F.struct(F.col(f"{prefix}received_at").alias("received_at"),
                    F.col(f"{prefix}request_id").alias("request_id"))


def requests_of(api_requests: DataFrame, route: str | None = None,
                method: str | None = None) -> DataFrame:
    """Requests of one route (and method), each request id once, with the parsed body ``v``
    (null when the body is not valid JSON) and the ``arrival`` order key.

    Logged copies of a request are identical, so any copy may stand for it; the route filter is
    applied before the de-duplicating shuffle.
    """
    df = api_requests
    if route is not None:
        df = df.filter(F.col("route") == F.lit(route))
    if method is not None:
        df = df.filter(F.col("method") == F.lit(method))
    return (df.dropDuplicates(["request_id"])
            .withColumn("v", F.expr("try_parse_json(body)"))
            .withColumn("arrival", arrival()))


class J:
    """Typed access to fields of a parsed JSON body held in a VARIANT column."""

    @staticmethod
    def get(key: str, v: str = "v") -> Column:
        return F.expr(f"variant_get({v}, '$.{key}')")

    @staticmethod
    def is_object(v: str = "v") -> Column:
        return F.coalesce(F.expr(f"schema_of_variant({v})").startswith("OBJECT"), F.lit(False))

    @staticmethod
    def present(key: str, v: str = "v") -> Column:
        """The key exists, even with a JSON null."""
        return J.get(key, v).isNotNull()

    @staticmethod
    def is_null(key: str, v: str = "v") -> Column:
        """Absent or JSON null."""
        return ~J.present(key, v) | J.is_json_null(key, v)

    @staticmethod
    def is_json_null(key: str, v: str = "v") -> Column:
        """The key exists with a JSON null."""
        return F.expr(f"is_variant_null(variant_get({v}, '$.{key}'))")

    @staticmethod
    def type_of(key: str, v: str = "v") -> Column:
        return F.expr(f"schema_of_variant(variant_get({v}, '$.{key}'))")

    @staticmethod
    def is_str(key: str, v: str = "v") -> Column:
        return F.coalesce(J.type_of(key, v) == "STRING", F.lit(False))

    @staticmethod
    def is_num(key: str, v: str = "v") -> Column:
        return F.coalesce(J.type_of(key, v).rlike(_NUMERIC), F.lit(False))

    @staticmethod
    def is_bool(key: str, v: str = "v") -> Column:
        return F.coalesce(J.type_of(key, v) == "BOOLEAN", F.lit(False))

    @staticmethod
    def is_array(key: str, v: str = "v") -> Column:
        return F.coalesce(J.type_of(key, v).startswith("ARRAY"), F.lit(False))

    @staticmethod
    def is_str_array(key: str, v: str = "v") -> Column:
        """A JSON array whose elements are all strings (an empty array qualifies)."""
        arr = F.expr(f"try_variant_get({v}, '$.{key}', 'array<variant>')")
        all_str = F.forall(arr, lambda e: F.coalesce(F.schema_of_variant(e) == "STRING", F.lit(False)))
        return F.coalesce(J.is_array(key, v) & all_str, F.lit(False))

    @staticmethod
    def str(key: str, v: str = "v") -> Column:
        return F.when(J.is_str(key, v), F.expr(f"variant_get({v}, '$.{key}', 'string')"))

    @staticmethod
    def num(key: str, v: str = "v") -> Column:
        return F.when(J.is_num(key, v), F.expr(f"variant_get({v}, '$.{key}', 'double')"))

    @staticmethod
    def bool(key: str, v: str = "v") -> Column:
        return F.when(J.is_bool(key, v), F.expr(f"variant_get({v}, '$.{key}', 'boolean')"))

    @staticmethod
    def str_array(key: str, v: str = "v") -> Column:
        return F.when(J.is_str_array(key, v),
                      F.expr(f"try_variant_get({v}, '$.{key}', 'array<string>')"))

    @staticmethod
    def array(key: str, v: str = "v") -> Column:
        return F.expr(f"try_variant_get({v}, '$.{key}', 'array<variant>')")


def first_wins(ok: Column, partition_by: list[str], order: str = "arrival") -> Column:
    """True for the earliest row (by ``order``) among rows with ``ok`` true in each partition."""
    w = Window.partitionBy(*partition_by)
    first = F.min(F.when(ok, F.col(order))).over(w)
    return ok & (F.col(order) == first)


def outcome_cols(reason: Column) -> list[Column]:
    return [F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
            reason.alias("reason")]


def first_reason(*rules: tuple[Column, str]) -> Column:
    """The reason of the first failed rule, or null when all pass. Each rule is
    (failed-condition, reason)."""
    expr = None
    for failed, reason in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr
