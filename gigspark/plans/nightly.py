"""Nightly jobs made of other jobs, each starting from the tables that the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigspark.operators import anomalies
from gigspark.plans.requests import import_shift_csv_job, record_shifts_job
from gigspark.session import output_dir
from gigspark.sources.tables import load_table, read_written_table


def nightly_shift_close(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take in the day's shifts, those sent by form and those in CSV files, then report how every worker
    with new shifts now stands.

    The CSV import starts from the tables that the form intake wrote, and the report from those that the
    import wrote. ``out_dir`` can be read as a folder of tables by later jobs. Refused requests lie in
    ``form/rejected``, refused CSV rows with their reasons in ``rows``.
    """
    out = out_dir or output_dir(spark, "nightly_shift_close")
    record_shifts_job(spark, tables_dir, f"{out}/form")
    import_shift_csv_job(spark, f"{out}/form", out)
    form, csv = (read_written_table(spark, f"{path}/shifts", "shifts")
                 .select("worker_id", "net_received", F.lit(source).alias("source"))
                 for source, path in (("form", f"{out}/form"), ("csv", out)))
    report = anomalies.closing_report(form.unionByName(csv), load_table(spark, out, "shifts"))
    report.write.parquet(f"{out}/closing")
    return spark.read.parquet(f"{out}/closing")
