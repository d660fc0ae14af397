"""Language identification by cross-parsing.

A text is parsed from left to right into the longest phrases that occur in a sample of a language.
The better the sample knows the text, the fewer phrases are needed: their number, times the bits
that name a place in the sample, estimates the cross entropy of the text given the language. A suffix
automaton of the sample recognises all its substrings, so parsing is one table look-up per letter.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigspark.llm.bytescan import blocks

UNKNOWN, GAP = 0, 1
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``steps[i][state * letters + code]`` is the next state, doubled, plus 1 if a phrase begins."""

    languages: tuple[str, ...]
    codes: np.ndarray  # by code point: UNKNOWN, GAP or a letter's code
    letters: int
    steps: tuple[np.ndarray, ...]
    phrase_bits: tuple[float, ...]


def letter_table() -> np.ndarray:
    """By code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton of all substrings of ``text`` (state 0 is the start)."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return edges


def _normal(points: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes without repeated gaps, and which places were kept."""
    out = codes[points]
    keep = out != GAP
    keep[1:] |= out[:-1] != GAP
    return out[keep], keep


def train(samples: dict[str, str]) -> LanguageModel:
    """A model of one text sample per language."""
    letters = letter_table()
    codes = np.where(letters, UNKNOWN, GAP).astype(np.uint8)
    points = {lang: code_points(text.lower()) for lang, text in samples.items()}
    seen = np.concatenate([np.zeros(0, np.uint32), *points.values()])
    known, counts = np.unique(seen[letters[seen]], return_counts=True)
    known = known[np.argsort(-counts, kind="stable")][:250]
    codes[known] = np.arange(2, 2 + len(known))
    width = 2 + len(known)
    steps, bits = [], []
    for text in points.values():
        sample = _normal(text, codes)[0]
        edges = suffix_automaton(sample)
        restart = np.ones(width, np.int32)  # an unseen letter is a phrase of its own
        for c, to in edges[0].items():
            restart[c] = 2 * to + 1
        table = np.tile(restart, (len(edges), 1))
        for state, row in enumerate(edges[1:], 1):
            for c, to in row.items():
                table[state, c] = 2 * to
        table[:, UNKNOWN] = 1
        steps.append(table.ravel())
        bits.append(float(np.log2(len(sample) + width)))
    return LanguageModel(tuple(samples), codes, width, tuple(steps), tuple(bits))


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
        docs_per_language: int = 64, sample_chars: int = 40_000) -> LanguageModel:
    """Learn every language of ``docs`` from a bounded sample of its labelled rows.

    Of each language, ``docs_per_language`` documents with the lowest hashed ids are drawn and
    ``sample_chars`` characters of them are learned, in equal shares. Rows without a language or text
    are passed over; languages whose sample has no text are not learned.
    """
    named = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rank = F.row_number().over(Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col))
    excerpt = F.substring(F.col(text_col), 1, sample_chars)
    drawn = (named.select(F.col(lang_col).alias("lang"), id_col, excerpt.alias("text"), rank.alias("n"))
             .filter(F.col("n") <= docs_per_language).select("lang", "n", "text").collect())
    samples = {}
    for lang in sorted({r["lang"] for r in drawn}):
        texts = sorted((r["text"] for r in drawn if r["lang"] == lang), key=len)
        chosen, room = [], sample_chars
        for i, text in enumerate(texts):  # short ones leave their share to the longer
            chosen.append(text[:room // (len(texts) - i)])
            room -= len(chosen[-1])
        if any(c.isalpha() for t in chosen for c in t):
            samples[lang] = "\n".join(chosen)
    return train(samples)


def phrase_counts(model: LanguageModel, texts: list[str], letters: np.ndarray,
                  stretch: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text needs in each language, and its number of letters.

    Texts are parsed in stretches of ``stretch`` characters side by side, whatever their lengths.
    """
    texts = [t.lower() for t in texts]
    points = code_points("".join(texts))
    ends = np.cumsum([0, *map(len, texts)])
    n_letters = np.diff(np.concatenate([[0], np.cumsum(letters[points])])[ends])
    codes, keep = _normal(points, model.codes)
    ends = np.concatenate([[0], np.cumsum(keep)])[ends]
    sizes = np.diff(ends)
    lanes = -(-sizes // stretch)
    owner = np.repeat(np.arange(len(texts)), lanes)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    start = ends[owner] + nth * stretch
    size = np.minimum(sizes[owner] - nth * stretch, stretch)
    order = np.argsort(-size, kind="stable")
    owner, start, size = owner[order], start[order], size[order]
    counts = np.zeros((len(model.languages), len(texts)), np.int64)
    if not len(owner):
        return counts, n_letters
    active = np.searchsorted(-size, -np.arange(size[0]), "left")  # stretches longer than each place
    state = [np.zeros(len(owner), np.int64) for _ in model.languages]
    phrases = np.zeros((len(model.languages), len(owner)), np.int64)
    for at in range(size[0]):
        n = active[at]
        code = codes[start[:n] + at]
        for i, steps in enumerate(model.steps):
            step = steps[state[i][:n] * model.letters + code]
            phrases[i, :n] += step & 1
            state[i][:n] = step >> 1
    for i in range(len(model.languages)):
        counts[i] = np.bincount(owner, phrases[i], len(texts)).astype(np.int64)
    return counts, n_letters


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct column: ``lang`` and ``score``.

    ``lang`` is the language whose sample explains the whole text in the fewest phrases, each weighed
    with the bits it costs; ties go to the language first in the alphabet. ``score`` is the share of
    phrase bits that it saves against the next best language, 0 for a tie and 1 if there is no other.
    A text that is null or has no letters, and any text if no language was learned, is ``und`` with
    score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letters: list[np.ndarray] = []

    @F.arrow_udf("lang string, score double")
    def parse(texts: pa.Array) -> pa.Array:
        model = shared.value
        if not letters:
            letters.append(letter_table())
        langs: list[str] = []
        scores: list[float] = []
        for first, last in blocks(texts):
            counts, n_letters = phrase_counts(model, [t or "" for t in texts[first:last].to_pylist()], letters[0])
            if not model.languages:
                langs += [UNDETERMINED] * (last - first)
                scores += [0.0] * (last - first)
                continue
            cost = counts * np.array(model.phrase_bits)[:, None]
            best = cost.argmin(0)
            ranked = np.sort(cost, 0)
            score = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(cost) > 1 else np.ones(len(best))
            langs += [model.languages[b] if n else UNDETERMINED for b, n in zip(best, n_letters, strict=True)]
            scores += np.where(n_letters > 0, np.clip(score, 0, 1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    # Marked as not repeatable, so that a filter on the result does not make Spark parse every text twice.
    return parse.asNondeterministic()(F.col(text_col))
