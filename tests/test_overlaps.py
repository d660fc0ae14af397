"""Counting shared tokens against Python's own sets and counters."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from gigspark.functions import overlaps


def test_shared_bigrams_equal_counters(monkeypatch):
    monkeypatch.setattr(overlaps, "TOKENS_AT_A_TIME", 3)
    monkeypatch.setattr(overlaps, "MEETINGS_AT_A_TIME", 50)
    rng = random.Random(4)
    # Made-up texts: few letters that are common, many that are rare, and characters beyond 16 bits.
    texts = ["", "a", "", "\U0001f600", "aaaa"] + ["".join(rng.choices("ab\U0001f600" + "".join(map(chr, range(200, 260))), [30, 30, 9] + [1] * 60, k=rng.randint(2, 30)))
                                                  for _ in range(60)]
    row, token = overlaps.bigram_tokens(pa.array(texts))
    bags = [Counter(t[i:i + 2] for i in range(len(t) - 1)) if len(t) > 1 else Counter([t]) for t in texts]
    want = [[(x & y).total() for y in bags] for x in bags]
    for cost in (1, 400, 10**9):
        monkeypatch.setattr(overlaps, "COST_OF_A_MEETING", cost)
        assert np.array_equal(overlaps.shared_counts(row, token, len(texts), row, token, len(texts)), want)
