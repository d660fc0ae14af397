"""Finding and collapsing stretches of text that repeat themselves word for word.

A generated or broken page often ends in a loop: the same word, line or paragraph over and over. Such
a loop is a run, a stretch whose words equal those ``period`` words earlier. All runs of a text are
found in one pass by a suffix automaton whose suffix links form a link-cut tree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period at least so often and has at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6
RUN = "struct<start: long, length: long, period: long>"


def squares(words: Iterable) -> Iterator[tuple[int, int]]:
    """(end, period) wherever the last ``period`` words equal the ``period`` words before them and are
    no repetition themselves, by end.

    The automaton's state of the text read so far, with its suffix links up to the root, stands for
    all its suffixes. Each path from the root holds one value, where its strings ended last; reading a
    word gives its whole path the new end. The stretches of the path that had another value tell how
    far back each suffix occurred before: a suffix as long as that distance makes a square. Paths are
    kept as splay trees ordered by depth, so that a word costs logarithmic time on average.
    """
    # State 0 is none, state 1 the root. up is the parent in a splay tree or, at its root, the state
    # above the path; ended is valid at the root of each splay tree.
    length, link, steps = [0, 0], [0, 0], [{}, {}]
    up, left, right, ended = [0, 0], [0, 0], [0, 0], [-1, -1]

    def add(size: int, above: int, onward: dict) -> int:
        for column, value in ((length, size), (link, above), (steps, onward), (up, above), (left, 0), (right, 0),
                              (ended, -1)):
            column.append(value)
        return len(length) - 1

    def rotate(x: int, p: int) -> None:
        g = up[p]
        if left[p] == x:
            b = left[p] = right[x]
            right[x] = p
        else:
            b = right[p] = left[x]
            left[x] = p
        if b:
            up[b] = p
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        up[p], up[x] = x, g

    def splay(x: int) -> None:
        p = up[x]
        while p and (left[p] == x or right[p] == x):
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                ended[x] = ended[g]
                rotate(*((p, g) if (left[g] == p) == (left[p] == x) else (x, p)))
            else:
                ended[x] = ended[p]
            rotate(x, up[x])
            p = up[x]

    last = 1
    for i, word in enumerate(words):
        state, at = add(length[last] + 1, 1, {}), last
        while at and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at:
            found = steps[at][word]
            if length[found] != length[at] + 1:
                # Split the state: the copy comes right above it, on the same path.
                whole = found
                splay(whole)
                found = add(length[at] + 1, link[whole], steps[whole].copy())
                above = left[whole]
                left[found], up[found], left[whole], link[whole] = above, whole, found, found
                if above:
                    up[above] = found
                while at and steps[at].get(word) == whole:
                    steps[at][word] = found
                    at = link[at]
            link[state] = up[state] = found
        below, on = state, up[state]
        while on:
            splay(on)
            back = i - ended[on]
            if length[up[on]] < back <= length[on]:
                yield i, back
            if right[on]:
                ended[right[on]] = ended[on]
            right[on] = below
            below, on = on, up[on]
        ended[below] = i
        last = state


def candidate_stretches(words: Sequence) -> Iterator[tuple[int, int]]:
    """(start, end) of stretches that hold all runs.

    Each word of a run occurs in it MIN_REPEATS times, so rarer words cut the text, and so on within
    the pieces as long as they shrink by a tenth.
    """
    todo = [(0, len(words))]
    while todo:
        start, end = todo.pop()
        piece = words[start:end]
        counts = Counter(piece)
        cuts = [start - 1, *(i for i, w in enumerate(piece, start) if counts[w] < MIN_REPEATS), end]
        for a, b in zip(cuts, cuts[1:]):
            if b - a > MIN_WORDS:
                if 10 * (b - a - 1) > 9 * (end - start):
                    yield a + 1, b
                else:
                    todo.append((a + 1, b))


def find_runs(words: Sequence) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period.

    A run is a stretch of at least MIN_REPEATS periods and MIN_WORDS words that no word beside it
    continues; ``period`` is its smallest. Squares of one period at neighbouring ends form one run.
    """
    runs = []
    for first, end in candidate_stretches(words):
        spans: dict[int, list[int]] = {}

        def close(period: int, a: int, b: int) -> None:
            if b - a >= max(MIN_WORDS, MIN_REPEATS * period):
                runs.append((first + a, b - a, period))

        for i, period in squares(words[first:end]):
            span = spans.get(period)
            if span and span[1] == i:
                span[1] = i + 1
            else:
                if span:
                    close(period, *span)
                spans[period] = [i + 1 - 2 * period, i + 1]
        for period, span in spans.items():
            close(period, *span)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run has after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's runs and its text without their repetitions: ``doc_id``, ``n_words``, ``runs``
    (``start`` as the number of a word from 0, ``length``, ``period``; by start, then period) and
    ``collapsed``, the words that are left, joined by single spaces.

    Words end at blanks, tabs and line ends. A null or empty text has no words, no runs and an empty
    result. Repeated rows stay, null ids too; other columns are ignored; an empty table gives no rows.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                sizes, found, left = [], [], []
                for text in part.column(1):
                    words = (text.as_py() or "").encode().split()
                    runs = find_runs(words)
                    sizes.append(len(words))
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    left.append(b" ".join(collapse(words, runs) if runs else words).decode())
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(found, kind), pa.array(left, pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(
        search, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")
