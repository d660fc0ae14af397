"""Complaint jobs over a folder of tables: feed, detail, comments, tags and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigspark.functions.common import SNAPSHOT_AS_OF
from gigspark.operators import categories
from gigspark.operators import clustering as cl
from gigspark.operators import grievances as gr
from gigspark.session import output_dir
from gigspark.sources.tables import Tables, read_state, write_changes


def grievance_feed_page(spark: SparkSession, tables_dir: str, platform=None, category=None,
                        status=None, limit: int = 50, offset: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gr.grievance_feed(t.grievances, t.grievance_tags, t.grievance_comments, platform,
                             category, status, limit, offset)


def grievance_details(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gr.grievance_detail(t.grievances, t.grievance_tags, t.grievance_comments, ids)


def comment_pages(spark: SparkSession, tables_dir: str, ids=None, limit: int = 20,
                  offset: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gr.comment_page(t.grievance_comments, t.grievances, ids, limit, offset)


def ranked_tag_lists(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    return gr.ranked_tags(Tables(spark, tables_dir).grievance_tags, ids)


def trending_tags_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.trending_tags(Tables(spark, tables_dir).grievance_tags)


def trending_tag_volume_report(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF,
                               days=7) -> DataFrame:
    return gr.trending_tag_volume(Tables(spark, tables_dir).grievance_tags, as_of, days)


def trending_tags_approx_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.trending_tags_approx(Tables(spark, tables_dir).grievance_tags)


def suggested_categories(spark: SparkSession, tables_dir: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return categories.categorize_grievances(Tables(spark, tables_dir).grievances, as_of)


def similar_grievance_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.35) -> DataFrame:
    return cl.similar_grievances(Tables(spark, tables_dir).grievances, threshold)


def similar_grievance_pairs_approx(spark: SparkSession, tables_dir: str,
                                   threshold: float = 0.35) -> DataFrame:
    return cl.similar_grievances_approx(Tables(spark, tables_dir).grievances, threshold)


def cluster_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cl.cluster_summaries(t.grievances, t.grievance_tags)


def cluster_new_grievances(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           threshold: float = 0.35, min_size: int = 3) -> DataFrame:
    """Cluster open unclustered complaints; write the new grievances state and the counts
    (clusters_created, grievances_updated); return the assignments as written."""
    t = Tables(spark, tables_dir)
    out = out_dir or output_dir(spark, "cluster_grievances")
    assignments = cl.cluster_grievances(t.grievances, threshold, min_size)
    assignments.write.mode("errorifexists").parquet(f"{out}/assignments")
    written = spark.read.parquet(f"{out}/assignments")
    updated = cl.apply_clusters(t.grievances.join(written.select("id"), "id", "left_semi"), written)
    write_changes(spark, updated, f"{out}/grievances", "grievances", tables_dir)
    cl.clustering_counts(written).write.mode("errorifexists").json(f"{out}/report")
    return written


def cluster_and_summarize(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          threshold: float = 0.35, min_size: int = 3) -> DataFrame:
    """Nightly job: cluster, write the updated grievances, then write and return the refreshed
    cluster summaries computed from the written table."""
    t = Tables(spark, tables_dir)
    out = out_dir or output_dir(spark, "cluster_and_summarize")
    cluster_new_grievances(spark, tables_dir, f"{out}/clustering", threshold, min_size)
    updated = read_state(spark, f"{out}/clustering/grievances", "grievances")
    summaries = cl.cluster_summaries(updated, t.grievance_tags)
    summaries.write.mode("errorifexists").parquet(f"{out}/summaries")
    return spark.read.parquet(f"{out}/summaries")
