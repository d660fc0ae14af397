"""Similar-complaint pairs, greedy seed clustering and cluster summaries.

Candidates are Open complaints without a cluster, blocked by (platform, category) exactly as
stored. Up to a third of a block's pairs are similar, so an index on tokens would spare little. Instead
each block is dealt into buckets, of which any two meet in one cell of a grid: each unordered pair is
compared in exactly one cell, and a block holding a large share of all complaints is compared by many
tasks. Only texts move to the cells, where the bigrams that all pairs share are counted at once; pairs
are handed on in small batches and never collected or shuffled.

Clustering compares a few texts at a time with all others. There, signatures of 512 bits bound what two
texts can share, which spares many dissimilar ones a comparison token by token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigspark.functions.common import global_rank, stable_id
from gigspark.functions.overlaps import bigram_tokens, numbered, shared_counts
from gigspark.session import checkpoint_root
from gigspark.functions.similarity import (SIGNATURE, bigram_array, code_points, dice_from_tokens, most_shared, normalized,
                                           numbered_bigrams, with_signature)

BLOCK = ["platform", "category"]

#: Text of a bucket, pairs of a task and tasks of a comparison; texts whose similar ones are handed on in one batch.
CHARS_PER_BUCKET, PAIRS_PER_TASK, MOST_TASKS, TEXTS_AT_A_TIME = 2_000_000, 1_000_000, 10_000, 64


def candidates(grievances: DataFrame) -> DataFrame:
    return (grievances.filter((F.col("status") == F.lit("Open")) & F.col("cluster_id").isNull())
            .select("id", *BLOCK, "created_at", normalized(F.col("description")).alias("norm")))


def _dealt(cand: DataFrame, per_bucket: int) -> tuple[DataFrame, int]:
    """Candidates in the cells of their block's grid, and the number of tasks that compare them."""
    known = cand.dropna(subset=["id", *BLOCK, "norm"])
    n, chars = F.count(F.lit(1)), F.sum(F.length("norm"))
    sizes = known.groupBy(*BLOCK).agg(n.cast("double").alias("n"),
                                      F.ceil(F.greatest(n / per_bucket, chars / CHARS_PER_BUCKET, F.lit(1))).cast("int").alias("buckets"))
    cells, pairs = sizes.agg(F.sum(F.col("buckets") * (F.col("buckets") + 1) / 2), F.sum(F.col("n") * F.col("n") / 2)).first()
    last = F.coalesce("buckets", F.lit(1)) - 1
    # Only blocks of several buckets are looked up, which are few.
    dealt = (known.join(F.broadcast(sizes.filter("buckets > 1").drop("n")), BLOCK, "left")
             .withColumn("bucket", F.pmod(F.xxhash64("id"), last + 1).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
             .withColumn("row", F.least("bucket", "other")).withColumn("col", F.greatest("bucket", "other")))
    return dealt, int(max(1, min(cells or 1, (pairs or 0) / PAIRS_PER_TASK, MOST_TASKS)))


def _similar_pairs(cand: DataFrame, threshold: float, per_bucket: int) -> DataFrame:
    """All pairs of one block over the threshold; of those with ``marks``, only pairs that agree in one of them."""
    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        platform, category, row, col = key
        cell = pa.Table.from_batches(batches).combine_chunks()
        ids = cell["id"].combine_chunks()
        order = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)
        bucket = cell["bucket"].to_numpy()
        a, b = np.flatnonzero(bucket == row.as_py()), np.flatnonzero(bucket == col.as_py())
        agree = None
        if "marks" in cell.column_names:
            marks = numbered(pc.list_flatten(cell["marks"]).to_numpy()).astype(np.int32).reshape(len(ids), -1).T
            agree = np.zeros((len(a), len(b)), bool)
            for mark in marks:
                agree |= mark[a][:, None] == mark[b]
            met_a, met_b = agree.any(axis=1), agree.any(axis=0)
            a, b, agree = a[met_a], b[met_b], agree[met_a][:, met_b]
        texts, tokens = bigram_tokens(cell["norm"].combine_chunks())
        size = np.bincount(texts, minlength=len(ids))
        sides = []
        for side in (a, b):
            place = np.full(len(ids), -1)
            place[side] = np.arange(len(side))
            mine = place[texts] >= 0
            sides += [place[texts[mine]], tokens[mine], len(side)]
        shared = shared_counts(*sides)
        for start in range(0, len(a), TEXTS_AT_A_TIME):
            some = slice(start, start + TEXTS_AT_A_TIME)
            score = 2.0 * shared[some] / (size[a[some]][:, None] + size[b])
            similar = score > threshold
            if agree is not None:
                similar &= agree[some]
            if row == col:
                similar &= order[a[some]][:, None] < order[b]
            x, y = similar.nonzero()
            left, right = a[some][x], b[y]
            swap = order[left] > order[right]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(platform, len(x)), pa.repeat(category, len(x)), ids.take(pa.array(np.where(swap, right, left))),
                 ids.take(pa.array(np.where(swap, left, right))), pa.array(score[x, y])],
                ["platform", "category", "id_a", "id_b", "similarity"])

    dealt, tasks = _dealt(cand, per_bucket)
    cell = [*BLOCK, "row", "col"]
    columns = [*cell, "id", "norm", "bucket", *(["marks"] if "marks" in cand.columns else [])]
    return (dealt.select(*columns).repartition(tasks, *cell).groupBy(*cell)
            .applyInArrow(compare, "platform string, category string, id_a string, id_b string, similarity double"))


def similar_grievances(grievances: DataFrame, threshold: float = 0.35,
                       pairs_per_cell: int = 16_000_000) -> DataFrame:
    """All unordered candidate pairs of one block whose Dice similarity exceeds ``threshold``,
    with ``id_a < id_b``. Texts under two characters are similar only to equal ones."""
    return _similar_pairs(candidates(grievances), threshold, max(int(pairs_per_cell ** 0.5), 1))


def similar_grievances_approx(grievances: DataFrame, threshold: float = 0.35,
                              hashes: int = 16, pairs_per_cell: int = 16_000_000) -> DataFrame:
    """Candidate pairs from MinHash signatures over bigram sets (a pair is a candidate when any
    of ``hashes`` min-hashes agree), then verified exactly: no false pairs; misses only pairs
    whose signatures never collide. Signatures are compared where the texts are, so no list of candidate
    pairs is moved or stored."""
    chars = candidates(grievances).dropna(subset=["norm"]).withColumn("chars", code_points(F.col("norm")))
    bigrams = chars.withColumn("bg", F.coalesce(bigram_array(F.col("chars")), F.array("norm")))
    marked = bigrams.withColumn("marks", F.transform(
        F.sequence(F.lit(0), F.lit(hashes - 1)),
        lambda s: F.array_min(F.transform(F.col("bg"), lambda x: F.xxhash64(s, x))))).drop("chars", "bg")
    return _similar_pairs(marked, threshold, max(int(pairs_per_cell ** 0.5), 1))


def greedy_clusters(links: DataFrame, min_size: int) -> DataFrame:
    """(id, seed) of every node that a greedy walk puts in a group.

    ``links`` has one row per pair of similar nodes, ``src`` before ``dst`` in the order of the walk.
    Walking in order, each free node gathers its free later neighbours if the group then has
    ``min_size`` members. The result is found in rounds, each a few joins over the links that are left:

    - a node without enough later neighbours left can't found a group, so its links go;
    - a node is a seed for certain once no possible seed can take it and enough of its neighbours have
      no earlier possible seed;
    - a node whose earliest possible seed is certain belongs to it, and all its links go.

    The earliest possible seed left is always settled, so every round makes progress; in practice few
    rounds are needed, since dense groups vanish at once.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    left = links.select("src", "dst").checkpoint()
    seeds = left.select(F.col("src").alias("seed")).limit(0)
    grouped = left.select(F.col("dst").alias("id"), F.col("src").alias("seed")).limit(0)
    while True:
        hopeless = (left.groupBy("src").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") < min_size - 1)
                    .join(seeds, F.col("src") == F.col("seed"), "left_anti"))
        left = left.join(hopeless, "src", "left_anti").checkpoint()
        if left.isEmpty():
            break
        first = left.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("seed")).checkpoint()
        certain = (first.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_size - 1)
                   .join(first.select(F.col("id").alias("seed")), "seed", "left_anti").select("seed"))
        seeds = seeds.unionByName(certain).distinct().checkpoint()
        taken = first.join(seeds, "seed", "left_semi").select("id", "seed").checkpoint()
        grouped = grouped.unionByName(taken)
        gone = taken.select("id")
        left = (left.join(gone.withColumnRenamed("id", "dst"), "dst", "left_anti")
                .join(gone.withColumnRenamed("id", "src"), "src", "left_anti").select("src", "dst"))
    return grouped.unionByName(seeds.select(F.col("seed").alias("id"), "seed"))


def _members_to_place(grievances: DataFrame) -> DataFrame:
    """Candidates with their tokens and their place in the order of the walk. Those that can found a cluster are
    marked: of equal texts only the first, since whatever is free for a later one was free for it too."""
    cand = global_rank(candidates(grievances).distinct(), ["created_at", "id"], "place")
    founders = cand.groupBy(*BLOCK, "norm").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("founder"))
    marked = cand.join(founders, "place", "left")
    known = marked.select("id", "place", *BLOCK, "founder")
    # A text without bigrams has itself as its only token, so it is similar to equal texts alone.
    short = (marked.filter(F.length("norm") < 2)
             .select(*known.columns, F.array(F.xxhash64("norm", F.lit(0))).alias("tokens"), F.lit(1).cast("long").alias("n_bigrams")))
    return with_signature(known.join(numbered_bigrams(cand, "place"), "place").unionByName(short))


#: Rows of numbers, and of texts with their tokens, that are sent to all tasks instead of moving what they are joined to.
MOST_NUMBERS, MOST_TEXTS = 1_000_000, 10_000


def _sent_whole(rows: DataFrame, most: int = MOST_NUMBERS) -> DataFrame:
    """Checkpointed ``rows``, marked to be sent to all tasks if they are few."""
    return F.broadcast(rows) if rows.count() <= most else rows


def cluster_grievances(grievances: DataFrame, threshold: float = 0.35, min_size: int = 3,
                       founders_at_a_time: int = 32) -> DataFrame:
    """Greedy seed clustering per block in (created_at, id) order.

    Each unassigned candidate is a seed and gathers the later unassigned candidates similar to
    it; a group of at least ``min_size`` becomes a cluster, otherwise nobody is assigned.
    ``cluster_id`` is hashed from the seed id, so reruns agree.

    The walk goes on in every block at once by a few possible founders, which are compared with all free
    candidates after them. So only the links of these few are held, not those of all similar pairs. Where
    links are rare, more founders are taken at a time.
    """
    checkpoint_root(grievances.sparkSession)
    stored = free = _members_to_place(grievances).checkpoint()
    held = free.count()
    ids = free.select("place", "id")
    settled = free.select("place").limit(0)
    cols = ["place", "tokens", "n_bigrams", *SIGNATURE]
    na, nb = F.col("n_bigrams_a"), F.col("n_bigrams_b")
    similar = ((F.col("place_a") < F.col("place_b")) & (2 * F.least(na, nb) > F.lit(threshold) * (na + nb))
               & (2 * most_shared("_a", "_b") > F.lit(threshold) * (na + nb)))
    found = free.select(F.col("place").alias("id"), F.col("place").alias("seed")).limit(0)
    while True:
        next_in_block = Window.partitionBy(*BLOCK).orderBy("place")
        founders = (free.filter("founder").select(*BLOCK, "place").withColumn("turn", F.row_number().over(next_in_block))
                    .filter(F.col("turn") <= founders_at_a_time).select("place").checkpoint())
        if founders.isEmpty():
            break
        left = free.join(_sent_whole(founders), "place", "left_semi").select(*BLOCK, *[F.col(c).alias(f"{c}_a") for c in cols])
        right = free.select(*BLOCK, *[F.col(c).alias(f"{c}_b") for c in cols])
        links = (right.join(_sent_whole(left.checkpoint(), MOST_TEXTS), BLOCK).filter(similar)
                 .filter(dice_from_tokens(F.col("tokens_a"), F.col("tokens_b"), na, nb) > F.lit(threshold))
                 .select(F.col("place_a").alias("src"), F.col("place_b").alias("dst")).checkpoint())
        members = greedy_clusters(links, min_size)
        found = found.unionByName(members)
        if links.count() < free.count():
            founders_at_a_time *= 4
        settled = settled.unionByName(members.select(F.col("id").alias("place"))).unionByName(founders).distinct().checkpoint()
        free = stored.join(_sent_whole(settled), "place", "left_anti")
        # The texts are written anew only once half of them are settled.
        if 2 * settled.count() >= held:
            stored = free = free.checkpoint()
            held, settled = free.count(), settled.limit(0)
    seeds = ids.select(F.col("place").alias("seed"), F.col("id").alias("cluster_seed"))
    members = found.withColumnRenamed("id", "place").join(ids, "place").join(seeds, "seed").select("id", "cluster_seed")
    sizes = members.groupBy("cluster_seed").agg(F.count(F.lit(1)).cast("int").alias("cluster_size"))
    return (members.join(sizes, "cluster_seed").select("id", "cluster_seed", "cluster_size")
            .withColumn("cluster_id", stable_id(F.lit("cluster"), F.col("cluster_seed"))))


def clustering_counts(assignments: DataFrame) -> DataFrame:
    return assignments.agg(F.count_distinct("cluster_seed").cast("bigint").alias("clusters_created"),
                           F.count(F.lit(1)).cast("bigint").alias("grievances_updated"))


def apply_clusters(grievances: DataFrame, assignments: DataFrame) -> DataFrame:
    """The grievances table with new cluster ids written into unclustered rows."""
    new = assignments.select("id", F.col("cluster_id").alias("new_cluster_id"))
    return (grievances.join(new, "id", "left")
            .withColumn("cluster_id", F.coalesce("cluster_id", "new_cluster_id"))
            .select(*grievances.columns))


def cluster_summaries(grievances: DataFrame, tags: DataFrame, min_members: int = 3) -> DataFrame:
    """Clusters of at least ``min_members`` complaints (any status): size, first and last
    report, the earliest member's text and the sorted distinct tags of all members."""
    members = grievances.filter(F.col("cluster_id").isNotNull())
    groups = (members.groupBy("cluster_id", *BLOCK)
              .agg(F.count(F.lit(1)).alias("member_count"),
                   F.min("created_at").alias("first_reported"),
                   F.max("created_at").alias("last_reported"),
                   F.min_by("description", F.struct("created_at", "id")).alias("sample_description"))
              .filter(F.col("member_count") >= min_members))
    tag_sets = (tags.select(F.col("grievance_id").alias("id"), "tag_name")
                .join(members.select("id", "cluster_id"), "id")
                .select("cluster_id", "tag_name").distinct()
                .groupBy("cluster_id").agg(F.array_sort(F.collect_list("tag_name")).alias("tags")))
    return (groups.join(tag_sets, "cluster_id", "left")
            .select("cluster_id", *BLOCK, F.col("member_count").cast("bigint"), "first_reported",
                    "last_reported", "sample_description",
                    F.coalesce("tags", F.array().cast("array<string>")).alias("tags")))


CLUSTER_SUMMARIES_SQL = """
WITH m AS (SELECT * FROM grievances WHERE cluster_id IS NOT NULL),
g AS (SELECT cluster_id, platform, category, count(*) AS member_count,
             min(created_at) AS first_reported, max(created_at) AS last_reported,
             arg_min(description, (created_at, id)) AS sample_description
      FROM m GROUP BY 1, 2, 3 HAVING count(*) >= 3),
t AS (SELECT m.cluster_id, list_sort(list(DISTINCT t.tag_name)) AS tags
      FROM grievance_tags t JOIN m ON m.id = t.grievance_id GROUP BY m.cluster_id)
SELECT g.cluster_id, platform, category, CAST(member_count AS BIGINT) AS member_count,
       first_reported, last_reported, sample_description,
       coalesce(t.tags, []::VARCHAR[]) AS tags
FROM g LEFT JOIN t USING (cluster_id)
"""
