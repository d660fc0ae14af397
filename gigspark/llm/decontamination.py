"""Benchmark passages in documents, found by the q-gram lemma.

A passage is any ``PASSAGE`` bytes of a benchmark text, or the whole of a shorter text. Two strings within
a few edits of one another share many q-grams on nearby diagonals (place in the document minus place in
the benchmark), so shared q-grams are ordered by overlapping diagonal bands and their place. Passages that
hold as many as the edit budget leaves are verified by banded alignment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigspark.llm.bytescan import blocks, packed

GRAM = 8
PASSAGE = 80
MAX_EDITS = 8
#: Diagonals in a band. Every diagonal lies in two bands, so one of them holds all that the edits can reach.
BAND = 2 * MAX_EDITS
#: Bytes of a document on the diagonals of a band beside one passage.
REGION = PASSAGE + BAND - 1
#: Shared q-grams that are looked at together.
MAX_SHARED = 2_000_000
MATCH = "array<struct<item_id:long,start:long,length:long,edits:int>>"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:32] = 32
_FOLD[65:91] += 32


@dataclass(frozen=True)
class PassageIndex:
    text: np.ndarray  # all benchmark texts, set apart by zeros
    items: np.ndarray
    starts: np.ndarray  # where each item's text begins
    lengths: np.ndarray  # by place, the length of the passage that begins there, or 0
    grams: np.ndarray  # sorted
    places: np.ndarray  # of each gram in the text
    present: np.ndarray  # by hashed gram, whether any text has it
    least_shared: int  # q-grams that the allowed edits leave in any passage
    words: list[tuple[int, bytes]]  # texts shorter than a gram, which count between word edges only


def allowed_edits(length: np.ndarray | int) -> np.ndarray | int:
    """``MAX_EDITS`` for a whole passage and in proportion for shorter ones, as long as a gram is left."""
    return np.maximum(np.minimum(length * MAX_EDITS // PASSAGE, length // GRAM - 1), 0)


def _grams(data: np.ndarray) -> np.ndarray:
    """The GRAM bytes from every place, as one number."""
    return np.ndarray((max(0, len(data) - GRAM + 1),), "<u8", np.ascontiguousarray(data), 0, (1,))


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)


def _apart(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The folded bytes of all texts with ``REGION`` zeros around each, and where each begins and ends."""
    data, offsets = packed(texts)
    data = _FOLD[data]
    shift = REGION * np.arange(1, len(texts) + 1)
    starts, ends = offsets[:-1] + shift, offsets[1:] + shift
    out = np.zeros(len(data) + REGION * (len(texts) + 1), np.uint8)
    for a, b, at, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), starts.tolist(), ends.tolist(), strict=True):
        out[at:end] = data[a:b]
    return out, starts, ends


def build_index(items: list[tuple[int, str]]) -> PassageIndex:
    """Passages start at every byte of a text that has ``PASSAGE`` bytes after it; blank texts have none."""
    items = [(item, text) for item, text in items if text and text.strip()]
    text, starts, ends = _apart(pa.array([t for _, t in items], pa.string()))
    lengths, words = np.zeros(len(text), np.int64), []
    for (item, _), a, b in zip(items, starts.tolist(), ends.tolist(), strict=True):
        if b - a < GRAM:
            words.append((item, text[a:b].tobytes()))
        else:
            lengths[a:max(a, b - PASSAGE) + 1] = min(b - a, PASSAGE)
    blank = np.concatenate([[0], np.cumsum(text == 0)])
    places = np.flatnonzero(blank[GRAM:] == blank[:-GRAM])
    grams = _grams(text)[places]
    order = np.argsort(grams, kind="stable")
    present = np.zeros(1 << 22, bool)
    present[_slot(grams)] = True
    sizes = np.unique(lengths[lengths > 0])
    least = int((sizes - GRAM + 1 - GRAM * allowed_edits(sizes)).min(initial=PASSAGE))
    return PassageIndex(text, np.array([i for i, _ in items], np.int64), starts, lengths, grams[order], places[order],
                        present, least, words)


def benchmark_indexes(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      max_bytes: int = 4 << 20) -> Iterator[PassageIndex]:
    """Indexes of all benchmark texts, each of about ``max_bytes`` of text, whatever their number.

    Texts shorter than a passage have indexes of their own, since fewer shared q-grams tell of them.
    """
    texts = benchmark.select(F.col(id_col).cast("long"), F.col(text_col)).filter(F.col(text_col).isNotNull()).distinct()
    held: dict[bool, list[tuple[int, str]]] = {False: [], True: []}
    size = {False: 0, True: 0}
    for item, text in texts.toLocalIterator():
        n = len(text.encode())
        short = n < PASSAGE
        held[short].append((item, text))
        size[short] += n
        if size[short] >= max_bytes:
            yield build_index(held[short])
            held[short], size[short] = [], 0
    for rest in held.values():
        if rest:
            yield build_index(rest)


def banded_edits(passages: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each passage into some part of its region.

    ``regions`` has the text on the diagonals 0 to ``regions.shape[1] - PASSAGE``; only these are
    filled, all pairs at once. Zeros at the end of a passage fill it up and cost nothing.
    """
    width = regions.shape[1] - PASSAGE + 1
    passages, regions = np.ascontiguousarray(passages.T), np.ascontiguousarray(regions.T)
    row = np.zeros((width, passages.shape[1]), np.uint8)
    for i in range(PASSAGE):
        new = row + ((regions[i:i + width] != passages[i]) & (passages[i] != 0))
        np.minimum(new[:-1], row[1:] + np.uint8(1), out=new[:-1])
        for k in range(1, width):
            np.minimum(new[k], new[k - 1] + np.uint8(1), out=new[k])
        row = new
    return row.min(0).astype(np.int64)


def _likely_passages(index: PassageIndex, hits: np.ndarray, low: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Band and place (in the low 32 bits) of the passages that share enough q-grams on one band."""
    entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
    place = index.places[entry]
    diagonal = np.repeat(hits, n) - place + len(index.text)
    keys = np.concatenate([(diagonal // BAND * 2 << 32) + place, ((diagonal + MAX_EDITS) // BAND * 2 + 1 << 32) + place])
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]
    first, last = keys[:max(0, len(keys) - index.least_shared + 1)], keys[index.least_shared - 1:]
    close = last - first <= PASSAGE - GRAM
    # All passages around such a group of q-grams, each once.
    end, begin = first[close], last[close] - (PASSAGE - GRAM)
    begin[1:] = np.maximum(begin[1:], end[:-1] + 1)
    n = end - begin + 1
    found = np.repeat(begin, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return found[index.lengths[found & 0xFFFFFFFF] > 0]


def _search(index: PassageIndex, texts: pa.Array) -> list[list[dict]]:
    data, starts, ends = _apart(texts)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    if index.words:
        body = data.tobytes()
        for item, word in index.words:
            whole = re.compile(rb"(?<![0-9a-z])" + re.escape(word) + rb"(?![0-9a-z])")
            for d in range(len(texts)) if word in body else ():
                match = whole.search(body, starts[d], ends[d])
                if match:
                    found[d].append({"item_id": item, "start": int(match.start() - starts[d]), "length": len(word), "edits": 0})
    hits = np.flatnonzero(index.present[_slot(_grams(data))])
    # A match has so many hits within its length, so others are dropped before any look-up.
    reach = PASSAGE + MAX_EDITS
    many = np.searchsorted(hits, hits + reach) - np.arange(len(hits)) >= index.least_shared
    opened = np.concatenate([[0], np.cumsum(many)])
    hits = hits[opened[1:] > opened[np.searchsorted(hits, hits - reach)]]
    wanted = _grams(data)[hits]
    low = np.searchsorted(index.grams, wanted, "left")
    n = np.searchsorted(index.grams, wanted, "right") - low
    hits, low, n = hits[n > 0], low[n > 0], n[n > 0]
    total = np.concatenate([[0], np.cumsum(n)])
    regions = np.lib.stride_tricks.sliding_window_view(data, REGION)
    passages = np.lib.stride_tricks.sliding_window_view(index.text, PASSAGE)
    matches = [np.zeros((5, 0), np.int64)]
    a = 0
    while a < len(hits):
        b = max(a + 1, int(np.searchsorted(total, total[a] + MAX_SHARED, "right")) - 1)
        part = slice(a, int(np.searchsorted(hits, hits[b - 1] + reach)))  # with all of a match that begins before b
        likely = _likely_passages(index, hits[part], low[part], n[part])
        for c in range(0, len(likely), 20_000):
            band, place = likely[c:c + 20_000] >> 32, likely[c:c + 20_000] & 0xFFFFFFFF
            at = band // 2 * BAND - band % 2 * MAX_EDITS - len(index.text) + place
            edits = banded_edits(passages[place], regions[at])
            good = edits <= allowed_edits(index.lengths[place])
            at, place, edits = at[good], place[good], edits[good]
            doc = np.searchsorted(starts, at + REGION - 1, "right") - 1
            item = np.searchsorted(index.starts, place, "right") - 1
            first = np.maximum(at + MAX_EDITS - starts[doc], 0)
            matches.append(np.stack([doc, item, (place - index.starts[item]) // PASSAGE, first, edits]))
        a = b
    # Overlapping passages count once for each PASSAGE bytes of the item.
    table = np.concatenate(matches, 1)
    doc, item, section, first, edits = table[:, np.lexsort(table[2::-1])]
    if len(doc):
        group = np.stack([doc, item, section])
        new = np.flatnonzero(np.concatenate([[True], (group[:, 1:] != group[:, :-1]).any(0)]))
        for d, i, f, e in zip(doc[new], item[new], np.minimum.reduceat(first, new), np.minimum.reduceat(edits, new), strict=True):
            found[d].append({"item_id": int(index.items[i]), "start": int(f), "length": int(index.lengths[index.starts[i]]),
                             "edits": int(e)})
    return found


def benchmark_matches(spark: SparkSession, index: PassageIndex, text: Column) -> Column:
    """Per text, the benchmark passages found in it: item, about where (in UTF-8 bytes), and edits.

    Any ``PASSAGE`` bytes of the benchmark count if at most ``MAX_EDITS`` edits turn them into a part
    of the text; ASCII case and the kind of white space do not count. Overlapping passages are given
    once for each ``PASSAGE`` bytes of the item, with the fewest edits. A shorter benchmark text counts
    as a whole, with ``allowed_edits`` of its length, down to single words: leave items out that are
    too common to tell of a copy. Null and empty texts have no matches.
    """
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(MATCH)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("edits", pa.int32())]))
        return pa.array([m for a, b in blocks(texts) for m in _search(shared.value, texts[a:b])], kind)

    return search(text)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item of which it holds a passage: ``doc_id``, ``item_id``,
    ``start`` of the first one, ``n_passages`` and the fewest ``edits``. Clean documents have no row.

    Rows with one id count as one document; other columns are ignored.
    """
    out = None
    for index in benchmark_indexes(benchmark):
        matches = benchmark_matches(docs.sparkSession, index, F.col(text_col))
        found = docs.select(F.col(id_col).alias("doc_id"), F.inline(matches))
        out = found if out is None else out.unionByName(found)
    if out is None:
        out = docs.select(F.col(id_col).alias("doc_id"), F.inline(F.array().cast(MATCH))).limit(0)
    return out.groupBy("doc_id", "item_id").agg(F.min("start").alias("start"), F.count("*").alias("n_passages"),
                                                F.min("edits").alias("edits"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, unchanged."""
    for index in benchmark_indexes(benchmark):
        docs = docs.filter(F.size(benchmark_matches(docs.sparkSession, index, F.col(text_col))) == 0)
    return docs
