"""How much the token sets of many rows overlap, counted for all pairs at once inside a task.

Sets are given as two arrays, the row and the token of each entry; rows and tokens are numbered from 0 and no
entry comes twice. With a 0/1 matrix per side, the sizes of all intersections are one matrix product. Tokens that few
rows hold are left out of it, and the rows that share them are looked up.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Columns of the matrices and meetings of rows that are held at a time.
TOKENS_AT_A_TIME, MEETINGS_AT_A_TIME = 512, 1_000_000
#: Counting one meeting takes as long as so many cells of a column in the matrix product.
COST_OF_A_MEETING = 400


def numbered(values: np.ndarray) -> np.ndarray:
    """Equal values as equal numbers from 0."""
    return np.unique(values, return_inverse=True)[1].reshape(-1)


def shared_counts(row_a: np.ndarray, token_a: np.ndarray, n_a: int, row_b: np.ndarray, token_b: np.ndarray, n_b: int) -> np.ndarray:
    """The number of tokens that each of ``n_a`` rows shares with each of ``n_b`` others."""
    shared = np.zeros((n_a, n_b), np.float32)
    n = max(token_a.max(initial=-1), token_b.max(initial=-1)) + 1
    held_a, held_b = np.bincount(token_a, minlength=n), np.bincount(token_b, minlength=n)
    meetings = held_a * held_b
    common = meetings * COST_OF_A_MEETING > n_a * n_b
    # Rare tokens: each row that holds one meets those on the other side that do.
    rare = (meetings > 0) & ~common
    mine, order = rare[token_a], np.argsort(token_b, kind="stable")
    row, token, others = row_a[mine], token_a[mine], row_b[order]
    first = np.cumsum(held_b) - held_b
    task = np.cumsum(held_b[token]) // MEETINGS_AT_A_TIME
    for lo, hi in pairwise([0, *(np.flatnonzero(np.diff(task)) + 1), len(token)]):
        n_met = held_b[token[lo:hi]]
        met = np.arange(n_met.sum()) + np.repeat(first[token[lo:hi]] - np.cumsum(n_met) + n_met, n_met)
        np.add.at(shared.reshape(-1), np.repeat(row[lo:hi] * n_b, n_met) + others[met], np.float32(1))
    # Common tokens: a matrix product.
    column = np.where(common, np.cumsum(common) - 1, -1)
    for start in range(0, np.count_nonzero(common), TOKENS_AT_A_TIME):
        sides = []
        for row, token, n_rows in ((row_a, token_a, n_a), (row_b, token_b, n_b)):
            at = column[token] - start
            known = (at >= 0) & (at < TOKENS_AT_A_TIME) & common[token]
            sides.append(np.zeros((n_rows, min(TOKENS_AT_A_TIME, np.count_nonzero(common) - start)), np.float32))
            sides[-1][row[known], at[known]] = 1
        shared += sides[0] @ sides[1].T
    return shared


def bigram_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and token of every bigram of the texts. The second "ab" of a text is another token than its first, so that
    shared tokens count the intersection of the multisets. A text under two characters is its own only token."""
    size = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4").astype(np.int64)
    row = np.repeat(np.arange(len(size)), size)
    inside = row[1:] == row[:-1]
    single, empty = (size == 1)[row], np.flatnonzero(size == 0)
    rows = np.concatenate([row[1:][inside], row[single], empty])
    bigram = numbered(np.concatenate([(points[:-1] << 21 | points[1:])[inside], -2 - points[single], np.full(len(empty), -1)]))
    # Sorted by text and bigram, a repeat's number is its distance from the first.
    entry = np.sort(rows * (len(bigram) + 1) + bigram)
    rows, bigram = np.divmod(entry, len(bigram) + 1)
    at = np.arange(len(entry))
    repeat = at - np.maximum.accumulate(np.where(np.diff(entry, prepend=-1) != 0, at, 0))
    return rows, numbered(bigram * (repeat.max(initial=0) + 1) + repeat)
