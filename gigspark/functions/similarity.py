"""Dice similarity of complaint descriptions on character bigrams, as column expressions.

A description is normalised by removing all Unicode white space (case kept). Its bigrams are
the adjacent code-point pairs. Each occurrence of a bigram becomes one 64-bit token, the hash
of (bigram, occurrence number), so that the size of the intersection of two token arrays is the
size of the multiset intersection of their bigrams. Token arrays hold primitive longs, which
keeps pair comparisons free of string copies.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)\s", "")


def code_points(norm: Column) -> Column:
    """The text as an array of code points (a regex ``.`` never splits a surrogate pair)."""
    return F.regexp_extract_all(norm, F.lit(r"(?s)."), 0)


def bigram_array(chars: Column) -> Column:
    """Adjacent code-point pairs of a code-point array column. Pass a column reference (not an
    expression) so that the split runs once per text and the pairs are built in linear time."""
    n = F.size(chars)
    return F.when(n >= 2, F.transform(F.sequence(F.lit(1), n - 1),
                                      lambda i: F.concat(F.element_at(chars, i), F.element_at(chars, i + 1))))


def numbered_bigrams(df: DataFrame, id_col: str = "id", text_col: str = "norm") -> DataFrame:
    """(id, tokens, n_bigrams) per row with at least two characters: the bigram multiset as
    hashed (bigram, occurrence) tokens. Repeats are counted with a hash aggregation. Texts are dealt over
    tasks by their id first, so that only they are moved and not their bigrams. The tokens take far more room than the texts, so joins with them
    are not to send them to every task."""
    chars = df.select(id_col, text_col).repartition(id_col).select(id_col, code_points(F.col(text_col)).alias("chars"))
    exploded = chars.select(id_col, F.explode(bigram_array(F.col("chars"))).alias("bg"))
    counts = exploded.groupBy(id_col, "bg").agg(F.count(F.lit(1)).alias("k"))
    tokens = counts.select(id_col, "k", F.transform(F.sequence(F.lit(1), F.col("k").cast("int")),
                                                    lambda j: F.xxhash64(F.col("bg"), j)).alias("t"))
    return tokens.groupBy(id_col).agg(F.flatten(F.collect_list("t")).alias("tokens"),
                                      F.sum("k").alias("n_bigrams")).hint("merge")


def dice_from_tokens(tokens_a: Column, tokens_b: Column, n_a: Column, n_b: Column) -> Column:
    """2·|A ∩ B| / (|A| + |B|) for texts that both have bigrams."""
    return 2.0 * F.size(F.array_intersect(tokens_a, tokens_b)) / (n_a + n_b)


#: 64-bit words of a signature. With over ten, the compiled join grows past what the JVM optimises.
SIGNATURE_WORDS = 8
SIGNATURE = [*[f"sig_{i}" for i in range(SIGNATURE_WORDS)], "repeats"]


def with_signature(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Adds ``sig_0``, ``sig_1``, ..., a bitmap in which each token sets one bit, and ``repeats``, how many
    tokens found their bit set already."""
    words = [F.expr(f"coalesce(aggregate({tokens}, 0L, (bits, t) -> if(((t >> 6) & {SIGNATURE_WORDS - 1}) = {i}, "
                    f"bits | shiftleft(1L, cast(t & 63 as int)), bits)), 0L)").alias(f"sig_{i}") for i in range(SIGNATURE_WORDS)]
    marked = df.select("*", *words)
    bits = reduce(add, [F.bit_count(f"sig_{i}") for i in range(SIGNATURE_WORDS)])
    return marked.withColumn("repeats", F.coalesce(F.size(tokens), F.lit(0)) - bits)


def most_shared(a: str, b: str) -> Column:
    """The most tokens that two texts can share, from signature columns with the suffixes ``a`` and ``b``.

    Shared tokens set shared bits, except where two of them set the same one; that happens at most as
    often as in either text alone."""
    both = [F.bit_count(F.col(f"sig_{i}{a}").bitwiseAND(F.col(f"sig_{i}{b}"))) for i in range(SIGNATURE_WORDS)]
    return reduce(add, both) + F.least(f"repeats{a}", f"repeats{b}")
