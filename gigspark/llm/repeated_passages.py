"""Removal of passages that an earlier document also has, through an order of sampled suffixes.

Of all suffixes of a text only those at anchors are kept: the anchor of a passage is the run of
``ANCHOR`` bytes in it with the least hash, so equal passages have equal anchors. The stretch of passages
with one anchor is sorted by the anchor first and the rest of its bytes after, both as hashes, so
equal beginnings are neighbours.

Sampled splitters cut that order into buckets of bounded size, even where one stretch is in a third
of all documents. Every bucket is sorted on its own and compared with the stretch it was cut at.
Stretches that an earlier document has in full are settled so. Of the few others whose anchor occurs
elsewhere, every single passage is ordered in the same way.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigspark.llm.bytescan import blocks, gram_hashes, mix, packed, sliding_min
from gigspark.session import checkpoint_root

PASSAGE = 50
ANCHOR = 24
#: Most passages in a stretch, so that GRAMS grams of ANCHOR bytes cover all of it.
GRAMS = 5
LONGEST = GRAMS * ANCHOR - PASSAGE + 1
BUCKET_BYTES = 12 << 20
NO_ID = (1 << 63) - 1
LEAD_BYTES, REST_BYTES = 5, 6
SPANS = "array<struct<first:int,n:int>>"
DEALT = "bucket int, rows int, hashes binary, places binary, docs binary"


@dataclass
class Stretches:
    """Runs of passages: what they are ordered by, whose they are, where they begin and how many."""

    lead: np.ndarray
    rest: np.ndarray
    doc: np.ndarray
    tag: np.ndarray
    first: np.ndarray
    n: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> Stretches:
        return Stretches(*[getattr(self, c)[rows] for c in self.__dataclass_fields__])


def _high(values: np.ndarray, kept: int) -> np.ndarray:
    return values & ~np.uint64((1 << 8 * (8 - kept)) - 1)


def anchored_stretches(texts: pa.Array, doc: np.ndarray, tag: np.ndarray) -> Stretches:
    """All passages of the texts, in runs with one anchor."""
    data, offsets = packed(texts)
    count = max(0, len(data) - PASSAGE + 1)
    least = sliding_min(gram_hashes(data, ANCHOR), PASSAGE - ANCHOR + 1)[:count]
    owner = np.repeat(np.arange(len(doc)), np.diff(offsets))[:count]
    whole = np.arange(count) + PASSAGE <= offsets[owner + 1]
    fresh = np.ones(count, bool)
    fresh[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    # An anchor that repeats can go on for longer than the grams below reach.
    place = np.arange(count)
    fresh |= (place - np.maximum.accumulate(np.where(fresh, place, 0))) % LONGEST == 0
    first = np.flatnonzero(fresh & whole)
    ends = np.ones(count, bool)
    ends[:-1] = fresh[1:] | ~whole[1:]
    n = np.flatnonzero(ends & whole) - first + 1
    # A stretch is known by its length and by anchor-sized grams that cover all of its bytes.
    grams = gram_hashes(data, ANCHOR)
    last = first + n + PASSAGE - 1 - ANCHOR
    rest = mix(n.astype(np.uint64))
    for at in range(0, GRAMS * ANCHOR, ANCHOR):
        rest = mix(rest * np.uint64(0x9E3779B97F4A7C15) + grams[np.minimum(first + at, last)])
    return Stretches(_high(least[first], LEAD_BYTES), _high(rest, REST_BYTES), doc[owner[first]], tag[owner[first]],
                     first - offsets[owner[first]], n)


def single_passages(texts: pa.Array, doc: np.ndarray, tag: np.ndarray, spans: pa.Array) -> Stretches:
    """Every passage in the given spans, by itself."""
    data, offsets = packed(texts)
    owner, first, n = _spans(spans)
    at = np.repeat(offsets[owner] + first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    owner = np.repeat(owner, n)
    words = np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), 0, (1,))
    value = np.zeros(len(at), np.uint64)
    for i in [*range(0, PASSAGE - 7, 8), PASSAGE - 8]:
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + words[at + i])
    return Stretches(_high(value, LEAD_BYTES), _high(mix(value + np.uint64(1)), REST_BYTES), doc[owner], tag[owner],
                     at - offsets[owner], np.ones(len(at), np.int64))


def _spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    flat = spans.flatten()
    first, n = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    return np.repeat(np.arange(len(spans)), sizes), first, n


def bucket_of(rows: Stretches, cuts: Stretches) -> np.ndarray:
    """How many splitters come before each row in the order of lead, rest and document."""
    at, end = np.searchsorted(cuts.lead, rows.lead, "left"), np.searchsorted(cuts.lead, rows.lead, "right")
    tied = np.flatnonzero(at < end)
    while len(tied):
        i = at[tied]
        less = (cuts.rest[i] < rows.rest[tied]) | ((cuts.rest[i] == rows.rest[tied]) & (cuts.doc[i] < rows.doc[tied]))
        tied = tied[less]
        at[tied] += 1
        tied = tied[at[tied] < end[tied]]
    return at


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """Quicksort by the first key; only rows that tie are sorted by the next."""
    order = np.argsort(keys[0])
    group = np.zeros(len(order), np.int64)
    group[1:] = np.cumsum(keys[0][order[1:]] != keys[0][order[:-1]])
    for key in keys[1:]:
        tied = np.flatnonzero(np.bincount(group)[group] > 1) if len(group) else group
        order[tied] = order[tied][np.lexsort((key[order[tied]], group[tied]))]
        new = np.zeros(len(order), bool)
        new[1:] = (group[1:] != group[:-1]) | (key[order[1:]] != key[order[:-1]])
        group = np.cumsum(new)
    return order


def _bytes(values: np.ndarray, kept: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - kept:].tobytes()


def _values(data: bytes, kept: int) -> np.ndarray:
    out = np.zeros((len(data) // kept, 8), np.uint8)
    out[:, 8 - kept:] = np.frombuffer(data, np.uint8).reshape(-1, kept)
    return out.view("<u8").ravel()


def _dealt(rows: Stretches, cuts: Stretches) -> pa.RecordBatch:
    """One compact record per bucket."""
    bucket = bucket_of(rows, cuts)
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows[order], bucket[order]
    edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])[:len(bucket)]).tolist() + [len(bucket)]
    out = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        r = rows[a:b]
        fresh = np.ones(b - a, bool)
        fresh[1:] = (r.doc[1:] != r.doc[:-1]) | (r.tag[1:] != r.tag[:-1])
        places = np.concatenate([fresh.astype("<i4"), np.diff(r.first, prepend=0).astype("<i4"), r.n.astype("<i4")])
        owners = np.concatenate([r.doc[fresh], r.tag[fresh]]).astype("<i8")
        out.append((int(bucket[a]), b - a, _bytes(r.lead, LEAD_BYTES) + _bytes(r.rest, REST_BYTES),
                    pa.compress(places.tobytes(), "zstd", asbytes=True), owners.tobytes()))
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out, strict=True)) or [()] * 5, kinds, strict=True)],
                                      ["bucket", "rows", "hashes", "places", "docs"])


def _gathered(table: pa.Table) -> Stretches:
    parts = []
    for r in table.to_pylist():
        n = r["rows"]
        fresh, first, size = np.frombuffer(pa.decompress(r["places"], 12 * n, "zstd"), "<i4").astype(np.int64).reshape(3, n)
        doc, tag = np.frombuffer(r["docs"], "<i8").reshape(2, -1)[:, np.cumsum(fresh) - 1]
        parts.append(Stretches(_values(r["hashes"][:LEAD_BYTES * n], LEAD_BYTES), _values(r["hashes"][LEAD_BYTES * n:], REST_BYTES),
                               doc, tag, np.cumsum(first), size))
    return Stretches(*[np.concatenate([getattr(p, c) for p in parts]) for c in Stretches.__dataclass_fields__])


def judged(rows: Stretches, bucket: int, cuts: Stretches) -> tuple[np.ndarray, np.ndarray, Stretches]:
    """Which rows an earlier document has, and which others share an anchor with another document."""
    rows = rows[multikey_order(rows.lead, rows.rest, rows.doc)]
    new_lead, new = np.ones(len(rows.lead), bool), np.ones(len(rows.lead), bool)
    new_lead[1:] = rows.lead[1:] != rows.lead[:-1]
    new[1:] = new_lead[1:] | (rows.rest[1:] != rows.rest[:-1])
    starts = np.flatnonzero(new)
    earlier = rows.doc > rows.doc[starts][np.cumsum(new) - 1]
    lead = np.cumsum(new_lead) - 1
    several = np.bincount(lead, new)[lead] > 1
    firsts = np.flatnonzero(new_lead)
    if len(firsts):
        several &= (np.minimum.reduceat(rows.doc, firsts) != np.maximum.reduceat(rows.doc, firsts))[lead]
    # The splitter before this bucket is a row of an earlier one; groups may go on past both ends.
    if bucket > 0:
        cut = cuts[bucket - 1:bucket]
        earlier |= (rows.lead == cut.lead) & (rows.rest == cut.rest) & (rows.doc > cut.doc)
        several |= rows.lead == cut.lead
    if bucket < len(cuts.lead):
        several |= rows.lead == cuts.lead[bucket]
    return earlier, several & ~earlier, rows


def _compared(docs: DataFrame, stretches: Callable[..., Stretches], columns: list[str], sample: DataFrame,
              n_buckets: int) -> DataFrame:
    """Order all stretches of ``docs``; the rows that are repeated, or open."""
    spark = docs.sparkSession

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                r = stretches(*_inputs(batch.slice(i, 1)))
                r = r[np.unique(np.linspace(0, len(r.lead) - 1, 8).astype(int))] if len(r.lead) else r
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (r.lead, r.rest, r.doc)], ["lead", "rest", "doc"])

    drawn = sample.select(*columns).mapInArrow(some, "lead long, rest long, doc long").toArrow()
    lead, rest = (drawn[c].to_numpy().view(np.uint64) for c in ("lead", "rest"))
    doc = drawn["doc"].to_numpy()
    order = np.lexsort((doc, rest, lead))
    order = order[np.unique(np.linspace(0, len(order) - 1, n_buckets + 1).astype(int)[1:-1])] if len(order) else order
    none = np.zeros(len(order), np.int64)
    shared = spark.sparkContext.broadcast(Stretches(lead[order], rest[order], doc[order], none, none, none))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(2)):
                yield _dealt(stretches(*_inputs(batch.slice(a, b - a))), shared.value)

    def compare(table: pa.Table) -> pa.Table:
        earlier, others, rows = judged(_gathered(table), table["bucket"][0].as_py(), shared.value)
        told = earlier | others
        return pa.table({"doc": rows.doc[told], "tag": rows.tag[told], "first": rows.first[told].astype(np.int32),
                         "n": rows.n[told].astype(np.int32), "repeated": earlier[told]})

    return (docs.select(*columns).mapInArrow(deal, DEALT).groupBy("bucket")
            .applyInArrow(compare, "doc long, tag long, first int, n int, repeated boolean"))


def _inputs(batch: pa.RecordBatch) -> list:
    doc, tag = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
    return [batch.column(2), doc, tag, *batch.columns[3:]]


def _by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc", "tag").agg(F.collect_list(F.struct("first", "n")).alias("spans"))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    columns: list[list] = [[], [], [], []]
    for a, b in blocks(texts):
        data, offsets = packed(texts[a:b])
        owner, first, n = _spans(spans[a:b])
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, offsets[owner] + first, 1)
        np.add.at(edge, offsets[owner] + first + n - 1 + PASSAGE, -1)
        gone = np.cumsum(edge[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
        removed, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins))
        columns[0] += np.diff(offsets).tolist()
        columns[1] += np.diff(removed).tolist()
        columns[2] += np.diff(runs).tolist()
        columns[3] += [data[i:j][~gone[i:j]].tobytes() for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      ["n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the bytes that are left.

    Removed is every byte covered by ``PASSAGE`` bytes that also begin in a document with a smaller id,
    judged on the texts as given. A null id counts as the largest, a null text as an empty one.
    Rows with the same id do not affect one another; other columns are ignored. Passages are compared
    as hashes of 88 bits.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/repeated-passages-{uuid.uuid4().hex}"

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.crc32(text).alias("tag"), text.alias("text"))
    n_docs, n_bytes = source.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n_buckets = 1 + n_bytes // BUCKET_BYTES

    def one_in(share: int) -> Column:
        return F.pmod(F.xxhash64("doc", "tag"), F.lit(max(1, share))) == 0

    columns = ["doc", "tag", "text"]
    stretches = kept(_compared(source, anchored_stretches, columns, source.filter(one_in(n_docs // (16 * n_buckets))), n_buckets), "stretches")

    unsettled = _by_document(stretches.filter("not repeated"))
    open_docs, open_passages = stretches.filter("not repeated").agg(F.count_distinct("doc", "tag"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_buckets = 1 + open_passages // (BUCKET_BYTES // 12)
    few = F.broadcast(unsettled.filter(one_in(open_docs // (16 * n_buckets))))
    joined = source.join(unsettled, ["doc", "tag"], "left")
    passages = _compared(joined, single_passages, [*columns, "spans"], source.join(few, ["doc", "tag"]), n_buckets)

    spans = _by_document(stretches.filter("repeated").unionByName(passages.filter("repeated")))
    without = F.arrow_udf(_without, "n_bytes long, n_removed long, n_spans long, kept binary")
    done = source.join(spans, ["doc", "tag"], "left").select("doc", without("text", "spans").alias("r"))
    return done.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "r.*")

