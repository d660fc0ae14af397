"""Phrases whose words occur together more often than their parts suggest.

Phrases are mined length by length from one relation of word occurrences, stored in the order of
pieces (stretches between punctuation) and positions. Each round merges the relation with itself at
adjacent positions, counts the phrases, and goes on with the frequent ones only. Phrases are counted by
64-bit hashes of their words and spelled out once they are known to be frequent.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigspark.llm import bytescan
from gigspark.llm.url_filter import BITS_PER_KEY, bloom_words, in_bloom
from gigspark.session import checkpoint_root

UNLABELLED = "und"
WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = BLANK
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
#: Bytes of text in one row of the relation, and how many of these large rows are read at a time.
BLOCK_BYTES = 1 << 20
ROWS_AT_A_TIME = 4
#: Phrases counted together in a task before they are handed on.
PHRASES_AT_A_TIME = 2_000_000
#: ``piece`` and ``word`` hold 32-bit numbers, which pass Spark as bytes instead of one by one.
OCCURRENCES = "lang string, vocabulary array<string>, piece binary, word binary"


def _list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _occurrences(lang: str, texts: pa.Array) -> pa.RecordBatch:
    """One row of the relation: the words of some texts, numbered in order of first occurrence."""
    data, offsets = bytescan.packed(texts)
    kinds = KINDS[data]
    inside = kinds == WORD
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[offsets < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    # Numbers of pieces grow at each break and at each new text.
    piece = np.cumsum(kinds == BREAK)[starts] + np.searchsorted(offsets, starts, "right")
    ends = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside))
    letters = data[inside]
    letters = letters + 32 * ((letters >= 65) & (letters <= 90)).astype(np.uint8)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
    coded = words.dictionary_encode()
    columns = [pa.array([lang]), _list(coded.dictionary.cast(pa.string())), pa.array([piece.astype(np.int32).tobytes()]),
               pa.array([coded.indices.to_numpy().astype(np.int32).tobytes()])]
    return pa.RecordBatch.from_arrays(columns, ["lang", "vocabulary", "piece", "word"])


def word_occurrences(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The relation of all word occurrences per language, by piece and position. A row holds about
    BLOCK_BYTES of text: its words, and the piece and the word's number for every occurrence."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for a, b in bytescan.blocks(texts, BLOCK_BYTES):
                    yield _occurrences(lang, texts.slice(a, b - a))

    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNLABELLED))
    return docs.select(lang.alias("lang"), F.col(text_col)).mapInArrow(scan, OCCURRENCES)


def _phrase_hash(words: list[str]) -> Column:
    """One hash of a phrase from columns with those of its words, as ``_joined_hashes`` makes it."""
    return reduce(lambda h, w: F.shiftleft(h, 7).bitwiseOR(F.shiftrightunsigned(h, 57)).bitwiseXOR(F.col(w)), words,
                  F.lit(0).cast("long"))


def _joined_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the phrases of ``size`` words from each position."""
    count = max(len(words) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for j in range(size):
        out = (out << np.uint64(7) | out >> np.uint64(57)) ^ words[j:j + count]
    return out


def _numbers(values: pa.Scalar) -> np.ndarray:
    return np.frombuffer(values.as_buffer(), np.int32)


def _word_counts(relation: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``n`` of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, vocabulary, word in zip(*batch.columns):
                n = np.bincount(_numbers(word), minlength=len(vocabulary))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(n)), vocabulary.values, pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    return (relation.select("lang", "vocabulary", "word").mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def _distinct(blocks: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(phrases, counts) over blocks of (hashes of a vocabulary, phrases as columns of numbers in it); the phrases
    returned are columns of hashes."""
    hashes, number = np.unique(np.concatenate([h for h, _ in blocks]), return_inverse=True)
    starts = accumulate([len(h) for h, _ in blocks], initial=0)
    words = np.concatenate([number[phrases + at] for at, (_, phrases) in zip(starts, blocks)], axis=1)
    codes = words[0]
    for j, word in enumerate(words[1:], 2):
        if len(hashes) ** j >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * len(hashes) + word
    _, at, n = np.unique(codes, return_index=True, return_counts=True)
    return hashes[words[:, at]], n


def _phrase_counts(relation: DataFrame, size: int, frequent: Broadcast) -> DataFrame:
    """``w0``, ``w1``, ... (hashes of the words) and ``n`` of all phrases of ``size`` words whose both parts of one
    word less pass the filter ``frequent``."""
    names = [f"w{j}" for j in range(size)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            phrases, n = _distinct(held)
            return pa.RecordBatch.from_arrays([*map(pa.array, phrases.view(np.int64)), pa.array(n, pa.int64())], [*names, "n"])

        held, waiting = [], 0
        for batch in batches:
            for hashes, piece, word in zip(*batch.columns):
                hashes, piece, word = hashes.values.to_numpy().view(np.uint64), _numbers(piece), _numbers(word)
                if len(word) < size:
                    continue
                known = in_bloom(_joined_hashes(hashes[word], size - 1), frequent.value)
                # Merge the phrases at neighbouring positions of one piece.
                first = np.flatnonzero(known[:-1] & known[1:] & (piece[:len(known) - 1] == piece[size - 1:]))
                held.append((hashes, np.stack([word[first + j] for j in range(size)])))
                waiting += len(first)
                if waiting >= PHRASES_AT_A_TIME:
                    yield counted()
                    held, waiting = [], 0
        if held:
            yield counted()

    hashes = F.transform("vocabulary", lambda w: F.xxhash64("lang", w))
    return (relation.select(hashes.alias("hashes"), "piece", "word")
            .mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"]))
            .groupBy(*names).agg(F.sum("n").alias("n")))


def _spelled(phrases: DataFrame, words: DataFrame, size: int) -> DataFrame:
    """``lang``, ``phrase``, ``n`` of phrases given by the hashes of their words."""
    known = words.select(F.xxhash64("lang", "phrase").alias("h"), "lang", F.col("phrase").alias("word"))
    for j in range(size):
        named = known.select(F.col("h").alias(f"w{j}"), F.col("word").alias(f"word{j}"), *["lang"][j:])
        phrases = phrases.join(named, f"w{j}").drop(f"w{j}")
    return phrases.select("lang", F.concat_ws(" ", *[f"word{j}" for j in range(size)]).alias("phrase"), "n")


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand few rows at a time to Python, since each row of the relation is large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, ROWS_AT_A_TIME)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, text_col: str = "text",
                     lang_col: str = "lang", max_filter_mb: int = 32) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): ``lang``, ``phrase``, ``size`` and ``n`` of every phrase of up to ``max_words``
    words that occurs ``min_count`` times or more, and the number of all words per language.

    The frequent phrases of one length reach the tasks of the next as a Bloom filter of at most
    ``max_filter_mb``. What it lets through wrongly is counted and found to be rare, so a full filter
    costs time only.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/phrases-{uuid.uuid4().hex}"
    (word_occurrences(docs, text_col, lang_col).write.option("parquet.block.row.count.limit", ROWS_AT_A_TIME)
     .parquet(f"{folder}/occurrences"))
    relation = spark.read.schema(OCCURRENCES).parquet(f"{folder}/occurrences")
    schema = "lang string, phrase string, n long, size int"

    def kept(counts: DataFrame, columns: str, name: str) -> DataFrame:
        with _small_batches(spark):
            counts.filter(F.col("n") >= min_count).write.parquet(f"{folder}/{name}")
        return spark.read.schema(columns).parquet(f"{folder}/{name}")

    words = kept(_word_counts(relation).withColumn("size", F.lit(1)), schema, "frequent/1")
    found = words.select(F.xxhash64("lang", "phrase").alias("w0"))
    for size in range(2, max_words + 1):
        blocks = min(max(1, found.count() * BITS_PER_KEY // 64), (max_filter_mb << 20) // 8)
        hashes = [f"w{j}" for j in range(size)]
        frequent = spark.sparkContext.broadcast(bloom_words(found.select(_phrase_hash(hashes[:-1]).alias("h")), blocks))
        found = kept(_phrase_counts(relation, size, frequent), ", ".join(f"{c} long" for c in [*hashes, "n"]), f"hashed/{size}")
        _spelled(found, words, size).withColumn("size", F.lit(size)).write.parquet(f"{folder}/frequent/{size}")
    totals = relation.groupBy("lang").agg(F.sum(F.expr("octet_length(word) div 4")).alias("total"))
    return spark.read.schema(schema).parquet(*[f"{folder}/frequent/{s}" for s in range(1, max_words + 1)]), totals


def collocations(docs: DataFrame, top: int = 2000, max_words: int = 3, min_count: int = 10, covered_pct: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l``
    and ``r`` (those of the two parts at its weakest cut), ``n`` (all words) and ``score``, a million times
    a^2 / (l r), rounded down.

    Phrases have 2 to ``max_words`` words and lie between punctuation and line ends; A-Z count as small.
    The weakest cut is the one with the lowest score, the first of several. A phrase is left out if a
    longer one holds it in ``covered_pct`` percent of its occurrences or more. Ties go to the more
    frequent phrase, then by text. Null texts are empty, a null language is ``und``; repeated rows
    count; other columns are ignored; an empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, max_words, min_count, text_col, lang_col)
    words = F.split("phrase", " ")

    def part(start, size) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    known = phrases.select("lang", "phrase", "n")
    found = phrases.filter("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", words.alias("words"))
    cuts = found.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"),
                        "size", "words")
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r")}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    weakest = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    held = (found.filter("size > 2")
            .select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m"))
            .select("lang", "a", "words", "m", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)).alias("at"))
            .groupBy("lang", part(F.col("at"), F.col("m")).alias("phrase")).agg(F.max("a").alias("longer")))
    left = (weakest.join(held, ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("longer") < covered_pct * F.col("a"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (left.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                    F.col("total").alias("n"), "cut.score"))
