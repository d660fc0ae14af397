"""Graph algorithms over edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigspark.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(id, component) for every node of an undirected edge list: the smallest id reachable,
    found by min-label propagation. Each round is a join and an aggregation; labels are
    checkpointed in the shared checkpoint folder and rounds repeat until no label changes."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint(eager=True)
    labels = (both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label"))
              .withColumnRenamed("a", "id").checkpoint(eager=True))
    while True:
        proposed = (both.join(labels.withColumnRenamed("id", "b"), "b")
                    .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("p")))
        new = (labels.join(proposed, "id", "left")
               .select("id", F.least("label", F.coalesce("p", "label")).alias("label"))
               .checkpoint(eager=True))
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
