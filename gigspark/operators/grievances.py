"""Complaint feed, detail, comment pages and tag trends.

Children (tags, comments) are aggregated per complaint before they are joined to complaints; for
the feed the page is taken first and only the page's children are aggregated.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigspark.functions.common import clamp_days, global_page, page_within, python_ts

DESCRIPTION_PREVIEW = 300


def _ids_filter(df: DataFrame, col: str, ids) -> DataFrame:
    if ids is None:
        return df
    ids = [ids] if isinstance(ids, str) else list(ids)
    return df.filter(F.col(col).isin(ids))


def masked_author(is_anonymous: Column, worker_id: Column) -> Column:
    return F.when(is_anonymous, F.lit(None).cast("string")).otherwise(worker_id)


def grievance_feed(grievances: DataFrame, tags: DataFrame, comments: DataFrame,
                   platform: str | None = None, category: str | None = None,
                   status: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    """The public feed: newest first (ties by id), authors masked when anonymous, long
    descriptions shortened, with tag names and comment counts of the page's complaints."""
    g = grievances
    for col, val in (("platform", platform), ("category", category), ("status", status)):
        if val is not None:
            g = g.filter(F.col(col) == F.lit(val))
    page = global_page(g, [F.col("created_at").desc(), F.col("id")], offset, limit)
    ids = F.broadcast(page.select("id"))
    tag_lists = (tags.join(ids.withColumnRenamed("id", "grievance_id"), "grievance_id", "left_semi")
                 .groupBy("grievance_id").agg(F.array_sort(F.collect_list("tag_name")).alias("tags")))
    counts = (comments.join(ids.withColumnRenamed("id", "grievance_id"), "grievance_id", "left_semi")
              .groupBy("grievance_id").agg(F.count(F.lit(1)).alias("comment_count")))
    d = F.col("description")
    short = F.when(F.length(d) > DESCRIPTION_PREVIEW,
                   F.concat(F.substring(d, 1, DESCRIPTION_PREVIEW), F.lit("..."))).otherwise(d)
    return (page.join(tag_lists.withColumnRenamed("grievance_id", "id"), "id", "left")
            .join(counts.withColumnRenamed("grievance_id", "id"), "id", "left")
            .select("position", "id", masked_author(F.col("is_anonymous"), F.col("worker_id")).alias("worker_id"),
                    "platform", "category", short.alias("description"), "status", "is_anonymous",
                    "created_at", "cluster_id",
                    F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
                    F.coalesce("comment_count", F.lit(0)).cast("int").alias("comment_count")))


def _comment_authors(comments: DataFrame, grievances: DataFrame) -> DataFrame:
    """Comments of known complaints, with the author hidden when they wrote the anonymous
    complaint they reply to."""
    g = grievances.select(F.col("id").alias("grievance_id"), F.col("worker_id").alias("g_author"),
                          "is_anonymous")
    c = comments.join(g, "grievance_id")
    hide = F.col("is_anonymous") & (F.col("worker_id") == F.col("g_author"))
    return c.withColumn("shown_worker_id",
                        F.when(hide, F.lit(None).cast("string")).otherwise(F.col("worker_id")))


def grievance_detail(grievances: DataFrame, tags: DataFrame, comments: DataFrame, ids=None,
                     first_comments: int = 20) -> DataFrame:
    """Full detail of every complaint: tags, the first ``first_comments`` comments, the comment
    count and its cluster's size (counted over the whole table, before the id filter)."""
    cluster_sizes = (grievances.filter(F.col("cluster_id").isNotNull()).groupBy("cluster_id")
                     .agg(F.count(F.lit(1)).alias("total_in_cluster")))
    g = _ids_filter(grievances, "id", ids)
    t = (tags.groupBy("grievance_id")
         .agg(F.collect_list(F.struct("tag_name", "created_at")).alias("tags")))
    c = _comment_authors(comments, g)
    counts = c.groupBy("grievance_id").agg(F.count(F.lit(1)).alias("comment_count"))
    first = page_within(c, ["grievance_id"], [F.col("created_at"), F.col("id")], 0, first_comments)
    first = (first.groupBy("grievance_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "id", "shown_worker_id",
                                                        "comment_text", "created_at"))).alias("cs"))
             .select("grievance_id", F.transform("cs", lambda x: F.struct(
                 x.id.alias("id"), x.shown_worker_id.alias("worker_id"),
                 x.comment_text.alias("comment_text"), x.created_at.alias("created_at"))).alias("comments")))
    tag_t = t.schema["tags"].dataType.simpleString()
    com_t = first.schema["comments"].dataType.simpleString()
    j = (g.join(t.withColumnRenamed("grievance_id", "id"), "id", "left")
         .join(first.withColumnRenamed("grievance_id", "id"), "id", "left")
         .join(counts.withColumnRenamed("grievance_id", "id"), "id", "left")
         .join(cluster_sizes, "cluster_id", "left"))
    info = F.when(F.col("cluster_id").isNotNull(),
                  F.struct(F.col("total_in_cluster").cast("bigint").alias("total_in_cluster"),
                           "platform", "category"))
    return j.select("id", masked_author(F.col("is_anonymous"), F.col("worker_id")).alias("worker_id"),
                    "platform", "category", "description", "status", "is_anonymous", "created_at",
                    F.coalesce("tags", F.array().cast(tag_t)).alias("tags"),
                    F.coalesce("comments", F.array().cast(com_t)).alias("comments"),
                    F.coalesce("comment_count", F.lit(0)).cast("bigint").alias("comment_count"),
                    info.alias("cluster_info"))


def comment_page(comments: DataFrame, grievances: DataFrame, ids=None, limit: int = 20,
                 offset: int = 0) -> DataFrame:
    """A page of comments per known complaint, oldest first (ties by id)."""
    c = _comment_authors(_ids_filter(comments, "grievance_id", ids), grievances)
    paged = page_within(c, ["grievance_id"], [F.col("created_at"), F.col("id")], offset, limit)
    return paged.select("grievance_id", F.col("rank").cast("int"), "id",
                        F.col("shown_worker_id").alias("worker_id"), "comment_text", "created_at")


def ranked_tags(tags: DataFrame, ids=None) -> DataFrame:
    """Each complaint's tags: advocate tags first (then worker, then unflagged), newest first."""
    t = _ids_filter(tags, "grievance_id", ids)
    order = [F.col("is_advocate_tag").desc_nulls_last(), F.col("created_at").desc(), F.col("id")]
    return t.select("grievance_id", F.row_number().over(
        Window.partitionBy("grievance_id").orderBy(*order)).cast("int").alias("rank"),
        "tag_name", "is_advocate_tag", "created_at")


def trending_tags(tags: DataFrame, advocate_weight: int = 10, k: int = 10) -> DataFrame:
    """All-time top ``k`` tag names by ``advocate_weight`` × advocate + worker mentions."""
    g = tags.groupBy("tag_name").agg(
        F.count_if(F.col("is_advocate_tag") == F.lit(True)).alias("advocate_mentions"),
        F.count_if(F.col("is_advocate_tag") == F.lit(False)).alias("worker_mentions"))
    g = g.withColumn("trend_score", F.col("advocate_mentions") * advocate_weight + F.col("worker_mentions"))
    return (g.orderBy(F.col("trend_score").desc(), "tag_name").limit(k)
            .select("tag_name", *[F.col(c).cast("bigint") for c in
                                  ("advocate_mentions", "worker_mentions", "trend_score")]))


def trending_tag_volume(tags: DataFrame, as_of=None, days=7, k: int = 10) -> DataFrame:
    """Top ``k`` tag names by use count after ``as_of - days`` (no cap; negative days is kept)."""
    n = clamp_days(days, 7, None, negative_is_default=False)
    since = python_ts(as_of) - dt.timedelta(days=n)
    g = (tags.filter(F.col("created_at") > F.lit(since)).groupBy("tag_name")
         .agg(F.count(F.lit(1)).alias("count")))
    return g.orderBy(F.col("count").desc(), "tag_name").limit(k).select(
        "tag_name", F.col("count").cast("bigint"))


def trending_tags_approx(tags: DataFrame, support: float = 0.01, counters: int = 400) -> DataFrame:
    """Heavy hitters of ``tag_name`` in one pass with mergeable Misra–Gries summaries.

    Each task reduces its rows to at most ``counters`` counters; summaries are summed and
    reduced once more. Every estimate lies in [true − N/(counters+1), true]. Names are reported
    when their estimate exceeds ``support``·N − N/(counters+1), which returns every name above
    ``support``·N and, for ``counters`` >= 1/(support/2) − 1, none at or below half of it.
    """
    k = counters

    def summarize(batches):
        # Self-contained so that executors need nothing but pandas.
        def _misra_gries(counts, size):
            if len(counts) <= size:
                return counts
            top = counts.nlargest(size + 1)
            reduced = top.iloc[:size] - top.iloc[-1]
            return reduced[reduced > 0]

        acc = None
        for pdf in batches:
            vc = pdf["tag_name"].value_counts()
            acc = vc if acc is None else acc.add(vc, fill_value=0)
            acc = _misra_gries(acc, k * 4)
        if acc is not None:
            acc = _misra_gries(acc, k)
            yield pd.DataFrame({"tag_name": acc.index.astype(object), "n": acc.values.astype("int64")})

    partial = tags.select("tag_name").mapInPandas(summarize, "tag_name string, n long")
    merged = partial.groupBy("tag_name").agg(F.sum("n").alias("n"))
    # The merged summary has at most ``counters`` rows per task, so its (k+1)-th largest count
    # and the row total are small scalars read once.
    ranked = merged.withColumn("r", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("tag_name"))))
    cut = ranked.filter(F.col("r") == k + 1).select("n").first()
    cut = cut[0] if cut else 0
    total = tags.count()
    threshold = total * support - total / (k + 1)
    return (ranked.filter(F.col("r") <= k).withColumn("approx_count", F.col("n") - F.lit(cut))
            .filter(F.col("approx_count") > F.lit(threshold))
            .select("tag_name", F.col("approx_count").cast("bigint")))

GRIEVANCE_FEED_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id) AS position FROM grievances),
pg AS (SELECT * FROM p WHERE position <= 50),
t AS (SELECT grievance_id, list(tag_name) AS tags FROM grievance_tags GROUP BY grievance_id),
c AS (SELECT grievance_id, count(*) AS n FROM grievance_comments GROUP BY grievance_id)
SELECT CAST(position AS INTEGER) AS position, pg.id,
       CASE WHEN is_anonymous THEN NULL ELSE worker_id END AS worker_id, platform, category,
       CASE WHEN length(description) > 300 THEN substring(description, 1, 300) || '...'
            ELSE description END AS description,
       status, is_anonymous, created_at, cluster_id,
       list_sort(coalesce(t.tags, []::VARCHAR[])) AS tags,
       CAST(coalesce(c.n, 0) AS INTEGER) AS comment_count
FROM pg LEFT JOIN t ON t.grievance_id = pg.id LEFT JOIN c ON c.grievance_id = pg.id
"""

COMMENT_PAGE_SQL = """
WITH c AS (
  SELECT c.*, CASE WHEN g.is_anonymous AND c.worker_id = g.worker_id THEN NULL
                   ELSE c.worker_id END AS shown,
         row_number() OVER (PARTITION BY c.grievance_id ORDER BY c.created_at, c.id) AS rk
  FROM grievance_comments c JOIN grievances g ON g.id = c.grievance_id)
SELECT grievance_id, CAST(rk AS INTEGER) AS rank, id, shown AS worker_id, comment_text, created_at
FROM c WHERE rk <= 20
"""

RANKED_TAGS_SQL = """
SELECT grievance_id,
       CAST(row_number() OVER (PARTITION BY grievance_id
            ORDER BY is_advocate_tag DESC NULLS LAST, created_at DESC, id) AS INTEGER) AS rank,
       tag_name, is_advocate_tag, created_at
FROM grievance_tags
"""

TRENDING_TAGS_SQL = """
SELECT tag_name, CAST(count(*) FILTER (WHERE is_advocate_tag) AS BIGINT) AS advocate_mentions,
       CAST(count(*) FILTER (WHERE NOT is_advocate_tag) AS BIGINT) AS worker_mentions,
       CAST(10 * count(*) FILTER (WHERE is_advocate_tag)
            + count(*) FILTER (WHERE NOT is_advocate_tag) AS BIGINT) AS trend_score
FROM grievance_tags GROUP BY tag_name
ORDER BY trend_score DESC, tag_name LIMIT 10
"""

TRENDING_TAG_VOLUME_SQL = """
SELECT tag_name, CAST(count(*) AS BIGINT) AS count
FROM grievance_tags WHERE created_at > TIMESTAMPTZ '2024-04-29 12:00:00+00' - INTERVAL 7 DAY
GROUP BY tag_name ORDER BY count DESC, tag_name LIMIT 10
"""
