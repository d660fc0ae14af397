"""Market-statistics jobs over a folder of tables, and the nightly market report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigspark.functions.common import SNAPSHOT_AS_OF
from gigspark.operators import market, pay_reports
from gigspark.session import output_dir
from gigspark.sources.tables import Tables


def city_median_report(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF,
                       city_zone: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return market.city_median(t.shifts, t.users, as_of, city_zone=city_zone)


def city_median_approx_report(spark: SparkSession, tables_dir: str,
                              as_of=SNAPSHOT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return market.city_median_approx(t.shifts, t.users, as_of)


def commission_trends_report(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF,
                             days=30, platform: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return market.commission_trends(t.shifts, as_of, platform=platform, days=days)


def zone_distribution_report(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF,
                             days=30) -> DataFrame:
    t = Tables(spark, tables_dir)
    return market.zone_distribution(t.shifts, t.users, as_of, days=days)


def vulnerability_flags_report(spark: SparkSession, tables_dir: str,
                               as_of=SNAPSHOT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return market.vulnerability_flags(t.shifts, t.users, as_of)


def top_complaints_report(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF,
                          days=7) -> DataFrame:
    t = Tables(spark, tables_dir)
    return market.top_complaints(t.grievances, as_of, days=days)


def platforms_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.platforms(Tables(spark, tables_dir).shifts)


def anonymized_shifts_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return market.anonymized_shifts(t.shifts, t.users)


def market_report(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Nightly batch: all five market reports at one ``as_of``, each written as JSON documents
    (null fields kept) to its own folder; returns the row count per (report, subject)."""
    t = Tables(spark, tables_dir)
    out_dir = out_dir or output_dir(spark, "market_report")
    reports = {
        "city_median": (market.city_median(t.shifts, t.users, as_of), F.col("city_zone")),
        "commission_trends": (market.commission_trends(t.shifts, as_of, days=30), F.col("platform")),
        "zone_distribution": (market.zone_distribution(t.shifts, t.users, as_of, days=30),
                              F.col("city_zone")),
        "vulnerability_flags": (market.vulnerability_flags(t.shifts, t.users, as_of), F.lit("*")),
        "top_complaints": (market.top_complaints(t.grievances, as_of, days=7), F.col("platform")),
    }
    counts = []
    for name, (df, subject) in reports.items():
        path = f"{out_dir}/{name}"
        (df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path))
        written = spark.read.schema(df.schema).json(path)
        counts.append(written.groupBy(subject.alias("subject")).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("report"), "subject",
                              F.col("row_count").cast("bigint")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def platform_scorecard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return market.platform_scorecard(t.shifts, t.grievances)


def worker_pay_standing_report(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pay_reports.worker_pay_standing(t.shifts, t.users, as_of)


def complaint_evidence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pay_reports.complaint_evidence(t.grievances, t.shifts, t.screenshots)


def suspect_shifts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pay_reports.suspect_shifts(t.shifts, t.screenshots)


def open_pay_data_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the open data as CSV files with a header, for download, and return what they hold."""
    t = Tables(spark, tables_dir)
    path = out_dir or output_dir(spark, "open_pay_data")
    figures = pay_reports.open_pay_data(t.shifts, t.users)
    figures.write.option("header", True).csv(path)
    return spark.read.schema(figures.schema).option("header", True).csv(path)
