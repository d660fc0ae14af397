"""Packing tokenised documents into training windows of fixed length.

Each task reads its share of the documents once and keeps a level array: how many open windows are
filled up to each length. The end piece of a document goes to the level that keeps the sum of the
squared counts least, which leads to few open windows and little padding.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Before a single space between white space, a split at that space would change the tokens.
UNSAFE = re.compile(r"\s \s|  ")
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer:
    """Byte-pair ids of whole texts, as little-endian 32-bit integers.

    No token spans the gap before a word, so texts are cut at single spaces and the ids of each word
    are remembered, up to ``max_words`` at a time. The ids are those of ``tokenizer_file``; the words go
    through the file of ranks beside it, which a faster encoder reads. A text that holds one of the
    tokenizer's special tokens is encoded by the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 400_000):
        import tiktoken
        from tokenizers import Tokenizer
        self._whole = Tokenizer.from_file(tokenizer_file)
        self._special = re.compile("|".join(re.escape(t.content) for t in self._whole.get_added_tokens_decoder().values()) or r"(?!)")
        with open(tokenizer_file.removesuffix(".json") + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}
        self._max_words = max_words

    def _encode(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if self._special.search(text):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if UNSAFE.search(text):
            return self._encode(text)
        first, *words = text.split(" ")
        known = self._known
        if len(known) > self._max_words:
            known.clear()
        out = [self._encode(first)]
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._encode(" " + word)
            out.append(ids)
        return b"".join(out)


class Packer:
    """Places pieces of at most ``capacity`` tokens in windows; yields windows as they close."""

    def __init__(self, capacity: int, max_open: int = 4096):
        self.capacity, self.max_open = capacity, max_open
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list]] = {}  # by fill level: windows, each a list of pieces
        self.n_open = 0

    def place(self, piece: tuple, size: int) -> list | None:
        """Put a piece into the best level; the window, if that fills it."""
        counts, top = self.counts, self.capacity - size
        # Growth of the sum of squares if a window moves from a level to that level plus size.
        growth = 2 * counts[size:] + 1
        growth[-1] = 0  # full windows are not counted
        growth[1:] -= 2 * counts[1:top + 1] - 1
        usable = counts[:top + 1] > 0
        usable[0] = True
        level = int(np.argmin(np.where(usable, growth, np.iinfo(np.int64).max)))
        window = self.open[level].pop() if level else []
        counts[level] -= level > 0
        self.n_open -= level > 0
        window.append(piece)
        if level + size == self.capacity:
            return window
        counts[level + size] += 1
        self.n_open += 1
        self.open.setdefault(level + size, []).append(window)
        return None

    def settle(self) -> Iterator[list]:
        """Close all open windows: the emptiest are cut up to fill the fullest, so that at most one
        stays short."""
        left = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        self.open, self.n_open = {}, 0
        self.counts[:] = 0
        current, room = [], self.capacity
        for doc, start, ids, tokens in (p for w in left for p in w):
            at, n = 0, len(ids) // 4
            while at < n:
                take = min(room, n - at)
                current.append((doc, start + at, ids[4 * at:4 * (at + take)], tokens))
                at, room = at + take, room - take
                if not room:
                    yield current
                    current, room = [], self.capacity
        if current:
            yield current


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents in windows of ``capacity`` tokens, one row per piece.

    ``start`` tells how many of the document's ids come before the piece, ``ids`` holds the piece's
    ids as little-endian 32-bit integers, ``doc_tokens`` the length of the whole document with
    ``end_id``, which closes each document. A null or empty text is a document of that id alone.
    Documents longer than a window fill whole windows first. Repeated rows are packed like any others;
    other columns are ignored; an empty table gives no rows. Every task leaves one short window at
    most. ``tokenizer_file`` and the ``.tiktoken`` file beside it must be readable on all executors.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = None, Packer(capacity)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def close(window: list) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, tokens in window:
                rows.append((doc, start, ids, tokens, sequence, offset))
                offset += len(ids) // 4
            sequence += 1

        def flush() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                              ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            encode = encode or WordTokenizer(tokenizer_file)
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encode(text or "") + end
                tokens = len(ids) // 4
                whole = tokens - tokens % capacity
                for at in range(0, whole, capacity):
                    close([(doc, at, ids[4 * at:4 * (at + capacity)], tokens)])
                if whole < tokens:
                    window = packer.place((doc, whole, ids[4 * whole:], tokens), tokens - whole)
                    if window:
                        close(window)
                    elif packer.n_open > packer.max_open:
                        for settled in packer.settle():
                            close(settled)
                if len(rows) >= 5000:
                    yield flush()
        for settled in packer.settle():
            close(settled)
        yield flush()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(pack, PIECES)
