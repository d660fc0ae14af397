"""Shards of documents along a Hilbert curve through their metadata.

Documents that are close in all chosen columns lie close on the curve, so each shard file holds a
small range of every column and readers skip files by their statistics whichever column they filter.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEVEL_BITS = 5


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each point of an n-dimensional grid with ``2**bits`` cells a
    side (Skilling's transform: undo the rotations from the highest bit down, then Gray-decode)."""
    x = [c.astype(np.int64).copy() for c in coordinates]
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] = np.where(high, x[0] ^ p, x[0] ^ swap)
            if i:
                x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn = np.where((x[n - 1] & q) != 0, turn ^ (q - 1), turn)
        q >>= 1
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            out = (out << 1) | (((x[i] ^ turn) >> b) & 1)
    return out


def _as_number(df: DataFrame, name: str) -> Column:
    """The column as a double in the same order; of strings, the six bytes after the prefix that all
    share."""
    kind = df.schema[name].dataType
    if not isinstance(kind, T.StringType):
        return F.col(name).cast("double")
    low, high = df.agg(F.min(name), F.max(name)).first()
    shared = 0
    while low and high and shared < min(len(low), len(high)) and low[shared] == high[shared]:
        shared += 1
    tail = F.substring(F.col(name), shared + 1, 6).cast("binary")
    return F.conv(F.rpad(F.substring(F.hex(tail), 1, 12), 12, "0"), 16, 10).cast("double")


def curve_column(df: DataFrame, dimensions: Sequence[str], bits: int = LEVEL_BITS) -> Column:
    """The curve index of each row. Every dimension is cut at its own quantiles into at most
    ``2**bits`` levels, so skewed values still spread; null takes the first level."""
    numbers = {d: _as_number(df, d) for d in dimensions}
    parts = 1 << bits
    cuts = df.agg(*[F.percentile_approx(n, [i / parts for i in range(1, parts)], 10_000).alias(f"q{i}")
                    for i, n in enumerate(numbers.values())]).first()
    edges = [np.unique(np.array(q or [], float)) for q in cuts]

    @F.arrow_udf("long")
    def index(*columns: pa.Array) -> pa.Array:
        levels = [np.searchsorted(e, np.nan_to_num(c.cast(pa.float64()).to_numpy(zero_copy_only=False), nan=-np.inf), "right")
                  for e, c in zip(edges, columns, strict=True)]
        return pa.array(hilbert_index(levels, bits))

    return index(*numbers.values())


def write_shards(docs: DataFrame, path: str, dimensions: Sequence[str], id_col: str = "doc_id",
                 n_shards: int = 16, bits: int = LEVEL_BITS) -> DataFrame:
    """Write ``docs`` under ``path`` in ``shard=K`` folders; return them with ``shard`` and ``slot``.

    Rows are ordered by curve index, then id, and cut into ``n_shards`` runs whose counts differ by
    one at most; ``slot`` counts from 0 along the curve within each shard. Input columns called
    ``shard``, ``slot``, ``curve_index`` or ``row_order`` are replaced. Null ids come first; repeated
    rows stay and lie together. With fewer rows than shards some shards are empty; an empty table
    gives no rows.
    """
    read = docs.sparkSession.read
    docs = docs.drop("shard", "slot", "curve_index", "row_order")
    order = ["curve_index", id_col]
    # One sort of all rows, written once: the exact cuts follow from the row counts of its files.
    placed = docs.withColumn("curve_index", curve_column(docs, dimensions, bits)).repartitionByRange(*order)
    runs = placed.sortWithinPartitions(*order).withColumn("row_order", F.monotonically_increasing_id())
    runs.write.option("compression", "zstd").parquet(f"{path}/_runs")
    runs = read.schema(runs.schema).parquet(f"{path}/_runs").withColumn("run", F.shiftright("row_order", 33))

    by_run = Window.orderBy("run")  # as many rows as the sort had partitions
    starts = (runs.groupBy("run").agg(F.count("*").alias("n"))
              .select("run", (F.sum("n").over(by_run) - F.col("n")).alias("before"),
                      F.sum("n").over(Window.partitionBy()).alias("total")))
    rank = F.col("before") + F.col("row_order").bitwiseAND(F.lit((1 << 33) - 1))
    shard = F.call_function("div", rank * n_shards, F.col("total")).cast("int")
    first = F.call_function("div", F.col("shard") * F.col("total") + (n_shards - 1), F.lit(n_shards))
    cut = (runs.join(F.broadcast(starts), "run").withColumn("shard", shard).withColumn("slot", rank - first)
           .select(*docs.columns, "curve_index", "slot", "shard"))
    cut.write.option("compression", "zstd").partitionBy("shard").parquet(f"{path}/shards")
    return read.schema(cut.schema).parquet(f"{path}/shards")
