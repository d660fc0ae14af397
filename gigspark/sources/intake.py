"""Intake of the raw request log: one row per request, arrival rank, body check, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigspark.functions.common import global_rank


def body_ok() -> F.Column:
    """CSV uploads need a non-empty body; other requests a JSON object body, except that a
    DELETE may have an empty body."""
    is_csv = F.coalesce(F.lower(F.col("content_type")).startswith("text/csv"), F.lit(False))
    empty = F.coalesce(F.length("body") == 0, F.lit(True))
    json_obj = F.coalesce(F.expr("schema_of_variant(try_parse_json(body))").startswith("OBJECT"), F.lit(False))
    return (F.when(is_csv, ~empty)
            .otherwise(json_obj | ((F.col("method") == F.lit("DELETE")) & empty)))


def request_log_intake(api_requests: DataFrame, with_body: bool = False) -> DataFrame:
    """De-duplicated log with ``seq`` (arrival rank from 1), ``body_ok`` and ``lag_seconds``, and ``body`` if asked for."""
    dedup = api_requests.dropDuplicates(["request_id"])
    ranked = global_rank(dedup, ["received_at", "request_id"])
    lag = F.when(F.col("sent_at").isNotNull(),
                 F.expr("(unix_micros(received_at) - unix_micros(sent_at)) div 1000000"))
    return ranked.select("request_id", "seq", "actor_id", "method", "route", "path_id",
                         "received_at", body_ok().alias("body_ok"),
                         lag.cast("bigint").alias("lag_seconds"), *["body"][:with_body])


REQUEST_LOG_INTAKE_SQL = """
WITH d AS (SELECT DISTINCT * FROM api_requests)
SELECT request_id,
       CAST(row_number() OVER (ORDER BY received_at, request_id) AS BIGINT) AS seq,
       actor_id, method, route, path_id, received_at,
       CASE WHEN lower(content_type) LIKE 'text/csv%' THEN coalesce(length(body) > 0, false)
            ELSE coalesce(json_valid(body) AND starts_with(ltrim(body, ' 	
'), '{'), false)
                 OR (method = 'DELETE' AND coalesce(length(body), 0) = 0) END AS body_ok,
       CASE WHEN sent_at IS NOT NULL THEN
            CAST(trunc((epoch_us(received_at) - epoch_us(sent_at)) / 1000000) AS BIGINT) END AS lag_seconds
FROM d
"""
