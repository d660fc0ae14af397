"""The whole preparation of a corpus on small tables, with and without languages to learn from."""

import pytest

import corpus_pipeline
from test_corpus import words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, digest string, sketches string"


def _run(spark, folder, rows):
    docs = [(i, text, lang, "s", len(text or ""), "x", "y") for i, text, lang in rows]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, words(40, 900))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r.doc_id for r in corpus_pipeline.run(spark, str(folder)).collect()}


@pytest.mark.parametrize("lang", ["en", None])
def test_only_bad_documents_go(spark, tmp_path, lang):
    clean = [(i, words(60, i), lang) for i in range(6)]
    rows = clean + [(10, clean[2][1], lang), (11, f"{words(20, 901)} {words(40, 900)}", lang), (12, None, lang), (13, "", None), (14, "123 !?", lang),
                    (15, "Ünïcödé", lang), (16, "a" * 70_000, lang), (17, "Mail ann@mail.example.com now", lang)]
    assert _run(spark, tmp_path, rows) == {0, 1, 2, 3, 4, 5, 15, 16, 17}


def test_empty_table(spark, tmp_path):
    assert _run(spark, tmp_path, []) == set()
