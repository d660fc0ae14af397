"""Anomaly-scoring jobs over the shifts table and over posted scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigspark.operators import anomalies as an
from gigspark.sources import payloads
from gigspark.session import checkpoint_root, output_dir
from gigspark.sources.tables import Tables


def unusual_deduction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.unusual_deduction(an.table_input(Tables(spark, tables_dir).shifts))


def income_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.income_drop(an.table_input(Tables(spark, tables_dir).shifts))


def hourly_rate_decline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.hourly_rate_decline(an.table_input(Tables(spark, tables_dir).shifts))


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.anomaly_report(an.table_input(Tables(spark, tables_dir).shifts))


def findings_by_platform_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.findings_by_platform(an.table_input(Tables(spark, tables_dir).shifts))


def shift_payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posted shifts as typed rows; the ids of rejected requests are written as JSON."""
    rows, rejected = payloads.read_shift_payloads(Tables(spark, tables_dir).api_requests)
    rejected.write.json(f"{output_dir(spark, 'read_shift_payloads')}/rejected")
    return rows


def anomaly_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per posted scoring request; rejected bodies get status 'rejected'. Bodies are
    parsed once and materialised, since both the typed rows and the status read them."""
    checkpoint_root(spark)
    parsed = payloads.parse_payloads(Tables(spark, tables_dir).api_requests).checkpoint(eager=True)
    rows, rejected = payloads.read_shift_payloads(None, parsed)
    bodies = Tables(spark, tables_dir).api_requests.select("request_id", "body").dropDuplicates(["request_id"])
    rejected.join(bodies, "request_id").write.json(f"{output_dir(spark, 'anomaly_payload_report')}/quarantine")
    shaped = rows.select("request_id", F.col("id").alias("shift_id"), "platform", "shift_date",
                         "hours_worked", "gross_earned", "platform_deductions", "net_received",
                         "position")
    report = an.anomaly_report(shaped, key=["request_id"], order=["position"])
    return (parsed.select("request_id", "ok", "worker_id").join(report, "request_id", "left")
            .select("request_id",
                    F.when(F.col("ok"), "ok").otherwise("rejected").alias("status"),
                    F.when(F.col("ok"), F.col("worker_id")).alias("worker_id"),
                    "total_shifts_analyzed", "anomalies_found", "anomalies", "summary"))
