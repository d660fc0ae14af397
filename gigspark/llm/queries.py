"""Runnable jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigspark.llm import (chat_format, collocations, decontamination, language, near_duplicates, packing, periodic_runs,
                          quality_model, quality_rules, repeated_passages, sharding, surrogates, url_filter)
from gigspark.session import output_dir
from gigspark.sources.tables import table_path

#: Hosts with their subdomains and paths, and what is decided for them.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]
#: Sites of unwanted pages, each listed under every ending, for addresses that no rule fits.
UNWANTED_SITES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]
SITE_ENDINGS = ["example.com", "example.net", "example.org"]


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.fit(docs.filter(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written in 16 shards along a curve through language, source and length."""
    docs = _read(spark, tables_dir, "documents")
    placed = sharding.write_shards(docs, output_dir(spark, "document_shards"), ["lang", "source", "n_chars"])
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed in windows of 1024 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(_read(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    return decontamination.contaminated_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def listed_urls(spark: SparkSession) -> DataFrame:
    """The table of listed URLs: the rules, and below them every unwanted site under each ending."""
    sites = [(f"{site}.{ending}", "block", 1) for site in UNWANTED_SITES for ending in SITE_ENDINGS]
    return spark.createDataFrame([(e, v, 2) for e, v in URL_RULES] + sites, "entry string, verdict string, priority int")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed: by the longest rule that fits, else by listed sites."""
    judged = url_filter.judge_urls(_read(spark, tables_dir, "pages"), listed_urls(spark))
    return judged.select("page_id", "host", "path", F.when(F.col("priority") == 2, F.col("listed")).alias("rule"),
                         F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    return quality_rules.quality_report(_read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of equal and nearly equal texts."""
    return near_duplicates.duplicate_classes(_read(spark, tables_dir, "documents"))


def private_documents(spark: SparkSession, tables_dir: str, key: str = "surrogates") -> DataFrame:
    """All documents with surrogates for the personal data in their texts."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key, count_col="n_replaced")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    docs = _read(spark, tables_dir, "documents")
    return quality_model.quality_scores(docs, quality_model.fit(docs, _read(spark, tables_dir, "labels")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones: counts and a digest."""
    left = repeated_passages.without_repeats(_read(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Conversations of plain texts formatted for training, as digests of what can be read back."""
    parts = conversations.withColumn("parts", chat_format.text_part(F.col("text")))
    return chat_format.conversation_digests(chat_format.format_turns(parts))


def run_digests(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the one with most repetitions, and
    digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(documents)
    # Runs come by start, then period, so the first of equals stays. Fractions are compared crosswise.
    most = F.reduce("runs", F.col("runs")[0], lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (found.withColumn("most", F.when(F.size("runs") > 0, most))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in every language."""
    return collocations.collocations(_read(spark, tables_dir, "documents"))
