"""Suggesting a category for new complaints, learned from the words of earlier ones.

The model is naive Bayes over the distinct words of a text: how often each word occurs per category is
one aggregation, and the weights are joined to the words of new texts. Scores are sums of decimals, so
they don't depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigspark.functions.common import as_of_ts, compared_text


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0))


def _exact(c: Column) -> Column:
    return c.cast("decimal(20,9)")


def category_model(labelled: DataFrame, smoothing: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """(categories, weights) from rows of ``category`` and ``description``. A text's score for a category is
    ``base``, plus ``unseen`` for each of its words, plus ``more`` for each word seen in the category."""
    seen = (labelled.select("category", F.explode(_words(F.col("description"))).alias("word"))
            .groupBy("category", "word").agg(F.count(F.lit(1)).alias("n")))
    size = seen.agg(F.count_distinct("word")).scalar()
    sums = seen.groupBy("category").agg(F.sum("n").alias("words"))
    unseen = F.log(F.lit(smoothing)) - F.log(F.coalesce("words", F.lit(0)) + smoothing * size + smoothing)
    categories = (labelled.groupBy("category").agg(F.count(F.lit(1)).alias("texts")).join(sums, "category", "left")
                  .select("category", "texts", _exact(F.log("texts")).alias("base"), _exact(unseen).alias("unseen")))
    weight = F.struct("category", _exact(F.log(F.col("n") + smoothing) - F.log(F.lit(smoothing))).alias("more"))
    return categories, seen.groupBy("word").agg(F.collect_list(weight).alias("weights"))


def categorize_grievances(grievances: DataFrame, as_of=None, learn_until_days: int = 30) -> DataFrame:
    """A suggestion for each complaint of the last ``learn_until_days`` days from its description alone,
    learned from all earlier ones. A text without a known word gets the most frequent category."""
    until = as_of_ts(as_of) - F.expr(f"interval {int(learn_until_days)} days")
    g = grievances.select("id", "description", "created_at", compared_text(F.col("category")).alias("category"))
    categories, weights = category_model(g.filter((F.col("created_at") <= until) & F.col("category").isNotNull()))
    later = g.filter(F.col("created_at") > until)
    # Equal texts are judged once.
    texts = later.select("description").distinct().withColumn("words", _words(F.col("description")))
    scores = (texts.select("description", F.size("words").alias("n_words"), F.explode("words").alias("word"))
              .join(weights, "word")
              .select("description", "n_words", F.inline("weights"))
              .groupBy("description", "n_words", "category").agg(F.sum("more").alias("more"))
              .join(categories, "category")
              .withColumn("score", F.col("base") + F.col("n_words") * F.col("unseen") + F.col("more")))
    best = scores.groupBy("description").agg(F.min(F.struct((-F.col("score")).alias("s"), "category")).alias("best"))
    usual = categories.agg(F.min(F.struct((-F.col("texts")).alias("t"), "category"))["category"]).scalar()
    return (later.join(best, "description", "left")
            .select("id", F.col("category").alias("filed_category"),
                    F.coalesce("best.category", usual).alias("suggested_category")))
