"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in column expression over the whole text, so the filter runs inside the
scan without a shuffle and without Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as by for from in is it of on or that the this to was with "
    "als auch auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au avec dans de des du elle en est et il la le les pas pour que qui sur un une "
    "al como con del el es la las lo los no para por se su un una y"
).split()

SPACES = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Threshold:
    """A text passes if ``low <= measure <= high``; a missing bound is open."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Prose of any length passes; tables, symbol noise, shouting marks and repeated lines do not.
THRESHOLDS = (
    Threshold("n_words", low=20),
    Threshold("mean_word_chars", low=2, high=12),
    Threshold("symbol_share", high=0.05),
    Threshold("exclamation_share", high=0.3),
    Threshold("stop_word_share", low=0.06),
    Threshold("dup_line_share", high=0.5),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a ``window``-word run that occurs twice or more in the text.

    ``window`` is a power of two. The runs' 64-bit hashes are sorted with their positions, so equal runs are neighbours and the
    cost stays near linear for any number of repeats.
    """
    def covered(places: Column) -> Column:
        def fresh(at: Column, i: Column) -> Column:
            return F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - at, F.lit(window)))
        return F.aggregate(F.transform(places, fresh), F.lit(0), lambda total, n: total + n)

    def repeats(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twin(items: Column) -> Column:
            def place(item: Column, i: Column) -> Column:
                same_before = (i > 0) & (F.get(items, F.greatest(i - 1, F.lit(0)))["h"] == item["h"])
                same_after = F.coalesce(F.get(items, i + 1)["h"] == item["h"], F.lit(False))
                return F.when(same_before | same_after, item["i"])
            return F.sort_array(F.filter(F.transform(items, place), lambda p: p.isNotNull()))

        found = bind(bind(ordered, twin), covered)
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(found)

    def joined(reach: int) -> Callable[[Column], Column]:
        return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + reach)))

    def runs_of(hashes: Column) -> Column:
        reach = 1
        while reach < window:  # runs of 2, 4, ... words
            hashes, reach = bind(hashes, joined(reach)), reach * 2
        return F.slice(hashes, F.lit(1), F.size(words) - (window - 1))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    several = F.size(words) > window
    return F.when(several, bind(runs_of(hashes), repeats)).otherwise(F.lit(0))


def text_measures(text: Column) -> Column:
    """A struct of counts over one text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0)

    def counts(words: Column) -> Column:
        joined = F.array_join(words, "")
        stops = F.filter(words, lambda w: F.lower(w).isin(*dict.fromkeys(STOP_WORDS)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            F.regexp_count(joined, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(joined, F.lit("!")).cast("long").alias("n_exclamations"),
            F.size(stops).cast("long").alias("n_stop_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            bind(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"))

    return bind(F.array_remove(F.split(text, SPACES), ""), counts)


def passes(thresholds: Sequence[Threshold], measures: dict[str, Column]) -> Column:
    """The threshold table as one boolean expression."""
    verdict = F.lit(True)
    for rule in thresholds:
        if rule.low is not None:
            verdict = verdict & (measures[rule.measure] >= F.lit(rule.low))
        if rule.high is not None:
            verdict = verdict & (measures[rule.measure] <= F.lit(rule.high))
    return verdict


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   thresholds: Sequence[Threshold] = THRESHOLDS) -> DataFrame:
    """One row per document: its id as ``doc_id``, the counts, and whether it is kept.

    ``base_failed`` marks texts under 20 words and texts of which over 30 % of the words lie in
    repeated runs; they are never kept. A null or empty text has no words and fails. Other columns
    of ``docs`` are ignored; repeated rows are judged one by one; an empty table gives no rows.
    """
    m = docs.select(F.col(id_col).alias("doc_id"), text_measures(F.col(text_col)).alias("m"))
    flat = m.select("doc_id", *[F.col(f"m.{c}").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_exclamations", "n_stop_words", "n_repeat_words")],
        F.col("m.lines.n_dup_lines").alias("n_dup_lines"), F.col("m.lines.n_lines").alias("n_lines"))
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    shares = {
        "n_words": F.col("n_words"),
        "mean_word_chars": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "exclamation_share": F.col("n_exclamations") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return flat.withColumn("base_failed", failed).withColumn("kept", ~failed & passes(thresholds, shares))
