"""Exact medians per key without holding a key's values in one task.

Pass 1 counts values per (key, bin) with a partial aggregation and finds, from running counts
over each key's bins, the bins that hold the middle ranks. Pass 2 reads only the rows of those
bins, counts their distinct values and picks the values at the middle ranks. Only bin counts
and the few values inside the middle bins are ever gathered per key, so the memory per key is
bounded by the value range over the bin width, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, key: Sequence[str], value: str, weight: str | None = None,
                 bin_width: float = 0.01) -> DataFrame:
    """(key..., median, n) with the continuous median (interpolated between the two middle values
    when the count is even) of the non-null ``value`` per key; ``weight`` is an optional
    positive integer count of repeats of each row."""
    key = list(key)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    v = df.select(*key, F.col(value).cast("double").alias("v"), w.alias("w")).filter(F.col("v").isNotNull())
    binned = v.withColumn("b", F.floor(F.col("v") / F.lit(bin_width)).cast("long"))
    bins = binned.groupBy(*key, "b").agg(F.sum("w").alias("c"))
    run = Window.partitionBy(*key).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*key)
    cum = (bins.withColumn("hi", F.sum("c").over(run)).withColumn("n", F.sum("c").over(whole))
           .withColumn("lo", F.col("hi") - F.col("c"))
           .withColumn("k1", F.floor((F.col("n") - 1) / 2)).withColumn("k2", F.ceil((F.col("n") - 1) / 2)))

    def holds(k):
        return (F.col("lo") <= F.col(k)) & (F.col(k) < F.col("hi"))

    target = cum.filter(holds("k1") | holds("k2")).select(*key, "b", "lo", "n", "k1", "k2")
    inside = (binned.join(target.select(*key, "b"), key + ["b"], "left_semi")
              .groupBy(*key, "b", "v").agg(F.sum("w").alias("c"))
              .join(target, key + ["b"]))
    ranked = (inside.withColumn("hi2", F.col("lo") + F.sum("c").over(
        Window.partitionBy(*key, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("lo2", F.col("hi2") - F.col("c")))

    def at(k):
        return F.max(F.when((F.col("lo2") <= F.col(k)) & (F.col(k) < F.col("hi2")), F.col("v")))

    return ranked.groupBy(*key).agg(
        (F.lit(0.5) * at("k1") + F.lit(0.5) * at("k2")).alias("median"), F.max("n").alias("n"))
