"""Judging web addresses against lists of canonical URLs.

Every address yields keys: each parent domain of its host joined to each leading part of its path
that is as long as some listed path. A blocked Bloom filter of the listed URLs drops nearly all keys
that are not listed; an exact hash join removes its false positives, and the longest listed URL that
is left decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_KEY = 16
BITS_SET = 5


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(hashes: np.ndarray) -> np.ndarray:
    """One 64-bit mask per hash with up to BITS_SET bits set."""
    mask = np.zeros(len(hashes), np.uint64)
    for i in range(BITS_SET):
        mask |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return mask


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)


def bloom_words(keys: DataFrame, blocks: int) -> np.ndarray:
    """The filter of ``keys`` (a column ``h`` of hashes), one 64-bit word per block.

    Each task builds the words of its keys; a word per task and block is merged by OR in Spark.
    """
    def build(batches):
        words = np.zeros(blocks, np.uint64)
        for batch in batches:
            h = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            np.bitwise_or.at(words, _block(h, blocks), _bits(h))
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(words[used].view(np.int64))],
                                         ["block", "word"])

    merged = (keys.mapInArrow(build, "block long, word long")
              .groupBy("block").agg(F.bit_or("word").alias("word")).toArrow())
    words = np.zeros(blocks, np.uint64)
    words[merged["block"].to_numpy()] = merged["word"].to_numpy().view(np.uint64)
    return words


def in_bloom(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each of the hashes."""
    mask = _bits(hashes)
    return words[_block(hashes, len(words))] & mask == mask


def judge_urls(pages: DataFrame, listed: DataFrame, id_col: str = "page_id", url_col: str = "url",
               max_filter_mb: int = 32) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``listed`` (the deciding URL or null) and
    what the list says of it, ``verdict`` and ``priority`` (null where nothing is listed).

    ``listed`` has ``entry`` (a host, then a path or nothing), ``verdict`` and ``priority``; an entry
    fits its host and all subdomains where the path begins with the entry's. The highest priority
    wins, then the longest entry. A null URL, or one without ``://``, has an empty host and path and
    fits nothing. Entries that are null or have no host fit nothing. An entry listed twice counts
    with its highest priority, then the verdict later in the alphabet. Repeated rows stay; other
    columns are ignored.

    The filter goes to every executor while it takes at most ``max_filter_mb``; a longer list is
    joined without it.
    """
    split = listed.select(
        F.translate(F.substring_index("entry", "/", 1), UPPER, LOWER).alias("h"), "entry", "verdict", "priority")
    entries = (split.filter(F.length("h") > 0)
               .select(F.concat("h", F.expr("substring(entry, length(h) + 1)")).alias("key"),
                       (F.length("entry") - F.length("h")).alias("path_chars"), "verdict", "priority")
               .groupBy("key", "path_chars").agg(F.max(F.struct("priority", "verdict")).alias("says")))
    sizes = [(r["path_chars"], r["n"]) for r in entries.groupBy("path_chars").agg(F.count("*").alias("n")).collect()]
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))

    labels = F.split("host", r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    lengths = F.array(*[F.lit(n) for n, _ in sorted(sizes)]).cast("array<int>")
    fitting = F.filter(lengths, lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(
        fitting, lambda n: F.concat(d, F.substring(F.col("path"), F.lit(1), n)))))
    # Equal addresses are judged once, whichever share of the pages they hold.
    candidates = (urls.select("host", "path").filter(F.length("host") > 0).distinct()
                  .select("host", "path", F.explode(keys).alias("key")))

    total = sum(n for _, n in sizes)
    n_blocks = max(1, -(-total * BITS_PER_KEY // 64))
    if n_blocks * 8 <= max_filter_mb << 20:
        spark = pages.sparkSession
        words = spark.sparkContext.broadcast(bloom_words(entries.select(F.xxhash64("key").alias("h")), n_blocks))

        @F.arrow_udf("boolean")
        def maybe_listed(hashes: pa.Array) -> pa.Array:
            h = hashes.to_numpy(zero_copy_only=False).view(np.uint64)
            mask = _bits(h)
            return pa.array((words.value[_block(h, n_blocks)] & mask) == mask)

        candidates = candidates.filter(maybe_listed(F.xxhash64("key")))
    best = (candidates.join(entries, "key").groupBy("host", "path")
            .agg(F.max(F.struct("says.priority", F.length("key").alias("chars"), "key", "says.verdict")).alias("best")))
    return (urls.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.key").alias("listed"),
                    F.col("best.verdict").alias("verdict"), F.col("best.priority").alias("priority")))
