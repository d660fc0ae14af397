import pytest

ODD_TEXTS = [None, "", " ", "!?", "word", "Ünïcödé \U0001f600 text", "a" * 70_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and repeated ids, odd texts, and columns named like those that the operators use."""
    rows = [(i, t, "x", i) for i, t in enumerate(ODD_TEXTS)] + [(None, "word", None, None), (4, "word", "x", 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, tag long")
