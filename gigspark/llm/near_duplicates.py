"""Near-duplicate documents by Order MinHash.

A text is a sequence of runs of five words, each labelled with how often it came before. Every sketch
takes the few runs with the smallest hashes, in the order in which they stand in the text, so texts
share a sketch if they share these runs in the same order. Texts with a common sketch are aligned,
and linked texts form classes.
"""

from __future__ import annotations

import bisect
import string
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigspark.functions.graphs import connected_components
from gigspark.llm.bytescan import blocks, mix, packed, word_hashes
from gigspark.llm.url_filter import BITS_PER_KEY, bloom_words, in_bloom
from gigspark.session import checkpoint_root

RUN_WORDS = 5
SKETCHES = 16
SKETCH_RUNS = 4
SIMILARITY = 0.8
#: Up to this many texts with a common sketch are all compared with one another.
SMALL_GROUP = 8
#: About so many texts, and bytes of text, of a large group lie on one side of a cell when its classes are compared.
CELL_TEXTS = 500
CELL_BYTES = 4 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[np.frombuffer(string.punctuation.encode(), np.uint8)] = 32


def labelled_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word runs of all texts, repeats told apart, and where each text's begin.

    Punctuation separates words; a text of one to four words is one run.
    """
    data, offsets = packed(texts)
    words, first = word_hashes(_FOLD[data], offsets)
    sizes = np.diff(first)
    short = np.flatnonzero((sizes > 0) & (sizes < RUN_WORDS))
    words = np.insert(words, np.repeat(first[short + 1], RUN_WORDS - sizes[short]), np.uint64(0))
    sizes[short] = RUN_WORDS
    n_runs = np.maximum(sizes - RUN_WORDS + 1, 0)
    starts = np.concatenate([[0], np.cumsum(n_runs)])
    owner = np.repeat(np.arange(len(sizes)), n_runs)
    at = np.arange(starts[-1]) + (np.cumsum(sizes) - sizes - starts[:-1])[owner]
    runs = np.zeros(len(at), np.uint64)
    for i in range(RUN_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[at + i]
    runs = mix(runs)
    keyed = runs + mix(owner.astype(np.uint64))
    order = np.argsort(keyed, kind="stable")
    ranked = keyed[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)]
    place = np.arange(len(ranked))
    repeat = place - np.maximum.accumulate(np.where(fresh, place, 0))
    again = order[repeat > 0]
    runs[again] = mix(runs[again] + repeat[repeat > 0].astype(np.uint64))
    return runs, starts


def order_sketches(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes per text, each of its smallest runs in text order; 0 for a text without
    words."""
    full = np.flatnonzero(np.diff(starts))
    out = np.zeros((len(starts) - 1, SKETCHES), np.uint64)
    if not len(full):
        return out
    bits = np.uint64(len(runs).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    place = np.arange(len(runs), dtype=np.uint64)
    known = np.append(runs, np.uint64(0))
    for j in range(SKETCHES):
        salt = np.uint64((j + 1) * 0xA24BAED4963EE407 % (1 << 64))
        ranks = mix(runs + salt) & ~low | place
        chosen = np.empty((SKETCH_RUNS, len(full)), np.int64)
        for r in range(SKETCH_RUNS):
            least = np.minimum.reduceat(ranks, starts[full])
            chosen[r] = np.where(least == np.iinfo(np.uint64).max, len(runs), (least & low).astype(np.int64))
            ranks[chosen[r][chosen[r] < len(runs)]] = np.iinfo(np.uint64).max
        chosen.sort(0)
        key = np.full(len(full), j, np.uint64)
        for row in chosen:
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + known[row])
        out[full, j] = key
    return out


def aligned_share(a: np.ndarray, b: np.ndarray) -> float:
    """Runs that a banded alignment of two texts matches, over all different runs of both.

    Each labelled run occurs once in a text, so the best alignment is the longest increasing chain of
    matches. Matches further off the diagonal than the runs that two similar texts may differ in
    cannot be part of it.
    """
    small, large = sorted((len(a), len(b)))
    if small < SIMILARITY * large or not small:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - SIMILARITY) * (small + large)
    near = np.abs(in_a - in_b) <= band
    in_b = in_b[near][np.argsort(in_a[near])]
    if len(in_b) < SIMILARITY * large:
        return 0.0
    if (in_b[1:] > in_b[:-1]).all():
        matched = len(in_b)
    else:
        tails: list[int] = []
        for x in in_b.tolist():
            i = bisect.bisect_left(tails, x)
            tails[i:i + 1] = [x]
        matched = len(tails)
    return matched / (small + large - matched)


def _sketches(texts: pa.Array) -> pa.Array:
    found = [order_sketches(*labelled_runs(texts[a:b])) for a, b in blocks(texts)]
    flat = np.concatenate([np.zeros((0, SKETCHES), np.uint64), *found]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * SKETCHES), pa.array(flat.ravel()))


def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in blocks(left):
        (x, x_at), (y, y_at) = labelled_runs(left[a:b]), labelled_runs(right[a:b])
        out += [aligned_share(x[x_at[i]:x_at[i + 1]], y[y_at[i]:y_at[i + 1]]) for i in range(b - a)]
    return pa.array(out, pa.float64())


def _compared_members(members: DataFrame) -> DataFrame:
    """Pairs to align first: all members of a small group with one another, those of a large one with its most
    typical text."""
    groups = members.groupBy("key").agg(
        F.count("*").alias("n"), F.max(F.struct("weight", (-F.col("doc")).alias("doc"))).alias("top"))
    placed = members.join(groups.select("key", "n", (-F.col("top.doc")).alias("typical")), "key")
    small = placed.filter(F.col("n") <= SMALL_GROUP).groupBy("key").agg(F.collect_set("doc").alias("docs"))
    both = F.flatten(F.transform("docs", lambda a: F.transform(
        F.filter("docs", lambda b: b > a), lambda b: F.struct(a.alias("doc"), b.alias("other")))))
    typical = (placed.filter(F.col("n") > SMALL_GROUP)
               .select(F.greatest("doc", "typical").alias("other"), F.least("doc", "typical").alias("doc")).filter("doc != other"))
    return small.select(F.inline(both)).unionByName(typical).distinct()


def _mixed_groups(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the large groups whose texts lie in several classes; those outside a group's largest class
    are ``apart``."""
    placed = (members.select("key", "doc").join(classes.withColumnRenamed("id", "doc"), "doc", "left")
              .select("key", "doc", F.coalesce("component", "doc").alias("class")))
    mixed = (placed.groupBy("key", "class").agg(F.count("*").alias("n"))
             .groupBy("key").agg(F.sum("n").alias("texts"), F.count("*").alias("classes"), F.max(F.struct("n", "class")).alias("most"))
             .filter((F.col("texts") > SMALL_GROUP) & (F.col("classes") > 1)))
    return (placed.join(mixed.select("key", F.col("most.class").alias("largest")), "key")
            .select("key", "doc", "class", (F.col("class") != F.col("largest")).alias("apart")))


def _class_links(mixed: DataFrame, bodies: DataFrame) -> DataFrame:
    """Pairs of classes that hold similar texts of a common group.

    Every text that is ``apart`` meets all others of its group. A group is dealt over a grid of cells that
    grows with it, so a large one is compared by many tasks and each holds few texts."""
    sized = mixed.join(bodies.select("doc", F.octet_length("text").alias("size")), "doc")

    def parts(of):
        texts, size = F.count(F.when(of, 1)), F.sum(F.when(of, F.col("size")))
        return F.ceil(F.greatest(texts / CELL_TEXTS, size / CELL_BYTES, F.lit(1))).cast("int")

    grid = sized.groupBy("key").agg(parts(F.col("apart")).alias("rows"), parts(F.lit(True)).alias("columns"))
    dealt = mixed.join(grid, "key")
    bucket = lambda n: F.pmod(F.xxhash64("doc"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = dealt.filter("apart").select("key", bucket("rows").alias("row"), every("columns").alias("column"), "doc", "class", "apart")
    others = dealt.select("key", every("rows").alias("row"), bucket("columns").alias("column"), "doc", "class", F.lit(False).alias("apart"))
    return (asking.unionByName(others).join(bodies, "doc").groupBy("key", "row", "column")
            .applyInArrow(_linked_classes, "class long, other_class long").distinct())


def _linked_classes(cell: pa.Table) -> pa.Table:
    """Links between the classes of a cell: each text that is ``apart`` is compared with all others that no
    link joins to it yet. Texts that share too few runs in any order are not aligned."""
    texts, classes = cell["text"].combine_chunks(), cell["class"].to_numpy()
    found = [labelled_runs(texts[a:b]) for a, b in blocks(texts)]
    runs, sizes = np.concatenate([r for r, _ in found]), np.concatenate([np.diff(at) for _, at in found])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    apart = cell["apart"].to_numpy()
    kinds, kind = np.unique(runs, return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    listed = np.flatnonzero(~apart[owner])
    listed = listed[np.argsort(kind[listed], kind="stable")]
    holders, first = owner[listed], np.concatenate([[0], np.cumsum(np.bincount(kind[listed], minlength=len(kinds)))])
    joined, links = classes.copy(), []
    for i in np.flatnonzero(apart):
        own = kind[starts[i]:starts[i + 1]]
        n = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(holders[at], minlength=len(sizes))
        possible = shared / np.maximum(sizes[i] + sizes - shared, 1) >= SIMILARITY
        for j in np.flatnonzero(possible & (joined != joined[i])):
            if joined[j] != joined[i] and aligned_share(runs[starts[i]:starts[i + 1]], runs[starts[j]:starts[j + 1]]) >= SIMILARITY:
                links.append((classes[i], classes[j]))
                joined[joined == joined[j]] = joined[i]
    left, right = zip(*links, strict=True) if links else ((), ())
    return pa.table({"class": pa.array(left, pa.int64()), "other_class": pa.array(right, pa.int64())})


def _possible(source: DataFrame, wanted: DataFrame, max_filter_mb: int = 32) -> DataFrame:
    """``source`` without most rows whose ``doc`` is not in ``wanted``, so that few texts are shuffled.

    A Bloom filter of at most ``max_filter_mb`` decides; when full it lets more rows through."""
    blocks_needed = min(max(1, wanted.count() * BITS_PER_KEY // 64), (max_filter_mb << 20) // 8)
    words = source.sparkSession.sparkContext.broadcast(bloom_words(wanted.select(F.xxhash64("doc").alias("h")), blocks_needed))

    @F.arrow_udf("boolean")
    def maybe_wanted(hashes: pa.Array) -> pa.Array:
        return pa.array(in_bloom(hashes.to_numpy(zero_copy_only=False).view(np.uint64), words.value))

    return source.filter(maybe_wanted(F.xxhash64("doc")))


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id`` and ``class_id``, the smallest id of its class.

    Classes are the connected groups of texts that are equal, or whose five-word runs agree in order
    to ``SIMILARITY`` (matched over all different runs; case and punctuation do not count). Two texts
    at that limit miss each other in all sketches with a chance of about 1 in 5000. A null text is
    alone in its class; rows with a null id get a null class. Repeated rows stay; other columns are
    ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/near-duplicates-{uuid.uuid4().hex}"
    sketches, similarity = F.arrow_udf(_sketches, "array<long>"), F.arrow_udf(_similarity, "double")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = kept(source.select("doc", F.md5("text").alias("digest"), sketches(F.lower("text")).alias("sketches")), "sketches")
    texts = kept(signed.filter("doc is not null and digest is not null").groupBy("digest")
                 .agg(F.min_by("sketches", "doc").alias("sketches"), F.min("doc").alias("doc")), "distinct")
    members = texts.select("doc", F.explode("sketches").alias("key")).filter("key != 0")
    shared = members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = members.join(shared, "key")
    weights = members.groupBy("doc").agg(F.sum("n").alias("weight"))
    members = kept(members.join(weights, "doc").select("key", "doc", "weight"), "members")

    def bodies(wanted: DataFrame, name: str) -> DataFrame:
        """The texts of the documents in ``wanted``."""
        wanted = kept(wanted.distinct(), f"wanted-{name}")
        return kept(_possible(source, wanted).join(wanted, "doc").dropDuplicates(["doc"])
                    .select("doc", F.lower("text").alias("text")), f"texts-{name}")

    pairs = kept(_compared_members(members), "pairs")
    compared = bodies(pairs.select("doc").unionByName(pairs.select(F.col("other").alias("doc"))), "pairs")
    others = compared.select(F.col("doc").alias("other"), F.col("text").alias("other_text"))
    links = kept(pairs.join(compared, "doc").join(others, "other").filter(similarity("text", "other_text") >= SIMILARITY)
                 .select("doc", "other"), "links")
    classes = connected_components(links, "doc", "other")
    # Texts of a large group met only its most typical one; what may still join two classes is compared in full.
    mixed = kept(_mixed_groups(members, classes), "mixed")
    if not mixed.isEmpty():
        joined = connected_components(kept(_class_links(mixed, bodies(mixed.select("doc"), "mixed")), "class-links"), "class", "other_class")
        joined = joined.select(F.col("id").alias("component"), F.col("component").alias("whole"))
        alone = joined.join(classes, "component", "left_anti").select(F.col("component").alias("id"), "whole")
        classes = (classes.join(joined, "component", "left").select("id", F.coalesce("whole", "component").alias("component"))
                   .unionByName(alone.withColumnRenamed("whole", "component")))
    first = texts.select("digest", "doc").join(classes.withColumnRenamed("id", "doc"), "doc", "left")
    first = first.select("digest", F.coalesce("component", "doc").alias("class_id"))
    return (signed.select(F.col("doc").alias("doc_id"), "digest").join(first, "digest", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id")))
