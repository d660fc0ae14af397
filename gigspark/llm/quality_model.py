"""Quality scores by co-training two views of a document: its text and its metadata.

Each view has a logistic classifier. In every round each one labels the unlabelled documents that it
is surest of, and the other learns from them. Both are then calibrated on labelled documents that
neither has seen, and their calibrated scores are combined.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigspark.llm.bytescan import blocks, packed, word_hashes

METADATA = "struct<source:string,lang:string,n_chars:long>"
META_SLOTS = 256

#: Byte classes: other, lower case, upper case, digit, space, line end, letters beyond ASCII, and one for
#: each mark that tables, markup and shouting are made of.
_MARKS = b".,!?|#*$%&<>=/-_:;\"'()"
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[32], _CLASS[10], _CLASS[128:] = 1, 2, 3, 4, 5, 6
_CLASS[np.frombuffer(_MARKS, np.uint8)] = np.arange(7, 7 + len(_MARKS))
_CLASSES = 7 + len(_MARKS)


def text_features(texts: pa.Array) -> np.ndarray:
    """Per text, how often each byte class follows each other, and how words repeat."""
    out = np.zeros((len(texts), _CLASSES ** 2 + 4))
    for a, b in blocks(texts):
        data, offsets = packed(texts[a:b])
        sizes = np.diff(offsets)
        kinds = _CLASS[data]
        owner = np.repeat(np.arange(b - a), sizes)
        pair = owner[1:] * _CLASSES ** 2 + kinds[:-1] * _CLASSES + kinds[1:]
        counts = np.bincount(pair[owner[1:] == owner[:-1]], minlength=(b - a) * _CLASSES ** 2)
        out[a:b, :-4] = np.sqrt(counts.reshape(b - a, -1) / np.maximum(sizes, 1)[:, None])
        words, first = word_hashes(data, offsets)
        n = np.diff(first)
        of = np.repeat(np.arange(b - a), n)
        twice = np.bincount(of[1:][(words[1:] == words[:-1]) & (of[1:] == of[:-1])], minlength=b - a)
        out[a:b, -4] = twice / np.maximum(n, 1)
        out[a:b, -3] = np.minimum(n, 50) / 50
        out[a:b, -2] = sizes / np.maximum(n, 1) / 20
        out[a:b, -1] = n == 0
    return out


def metadata_features(rows: pa.Array) -> np.ndarray:
    """Hashed source, language and their pair, and the length on a scale of doublings."""
    out = np.zeros((len(rows), META_SLOTS + 32))
    for i, row in enumerate(rows.to_pylist()):
        source, lang, size = row["source"], row["lang"], row["n_chars"]
        for name in (f"s{source}", f"l{lang}", f"{source}/{lang}"):
            out[i, zlib.crc32(name.encode()) % META_SLOTS] = 1
        out[i, META_SLOTS + min(31, max(0, size or 0).bit_length())] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Logistic:
    """Logistic regression on standardised features, fitted by Newton's method with a ridge."""

    ridge: float = 1.0

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 12) -> Logistic:
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        z = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        self.weights = np.zeros(z.shape[1])
        penalty = np.full(z.shape[1], self.ridge)
        penalty[-1] = 1e-3
        for _ in range(steps):
            p = _sigmoid(z @ self.weights)
            slope = z.T @ (p - y) + penalty * self.weights
            curve = (z * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ z + np.diag(penalty)
            self.weights -= np.linalg.solve(curve, slope)
        return self

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class QualityModel:
    text: Logistic
    metadata: Logistic
    combined: Logistic  # over the two logits: calibrates and weighs the views

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = self.text.logit(text), self.metadata.logit(metadata)
        return _sigmoid(self.combined.logit(np.column_stack([a, b]))), _sigmoid(a), _sigmoid(b)


def co_train(text: np.ndarray, metadata: np.ndarray, labels: np.ndarray, rounds: int = 4,
             per_round: int = 200, sure: float = 0.95) -> QualityModel:
    """Learn from rows of both views; ``labels`` are 1, 0, or -1 for unlabelled rows.

    A fifth of the labelled rows is kept apart for calibration. A round adds up to ``per_round``
    pseudo-labels from each view to what the other learns from, if it gives them ``sure`` or more.
    """
    labelled = np.flatnonzero(labels >= 0)
    apart, seen = labelled[::5], np.setdiff1d(labelled, labelled[::5])
    views = (text, metadata)
    known = [dict(zip(seen.tolist(), labels[seen].tolist(), strict=True)) for _ in views]
    pool = np.flatnonzero(labels < 0)
    for turn in range(rounds + 1):
        models = [Logistic().fit(view[list(k)], np.array(list(k.values()), float)) for view, k in zip(views, known, strict=True)]
        if turn == rounds or not len(pool):
            break
        for i in (0, 1):
            p = _sigmoid(models[i].logit(views[i][pool]))
            surest = np.argsort(-np.abs(p - 0.5), kind="stable")[:per_round]
            surest = surest[np.maximum(p, 1 - p)[surest] >= sure]
            known[1 - i].update({int(pool[s]): int(p[s] > 0.5) for s in surest if int(pool[s]) not in known[1 - i]})
    logits = np.column_stack([m.logit(v[apart]) for m, v in zip(models, views, strict=True)])
    return QualityModel(*models, Logistic().fit(logits, labels[apart].astype(float)))


def _metadata(docs: DataFrame) -> Column:
    kinds = {"source": "string", "lang": "string", "n_chars": "long"}
    return F.struct(*[(F.col(c) if c in docs.columns else F.lit(None)).cast(k).alias(c) for c, k in kinds.items()])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample_rows: int = 6000, excerpt: int = 20_000) -> QualityModel | None:
    """Co-train on at most ``sample_rows`` documents with a label and as many without one.

    They are those with the lowest hashed ids; of each, up to ``excerpt`` characters are learned. Rows
    with a null id, text or label are passed over. With fewer than ten documents of a class there is
    no model.
    """
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
    ids = (docs.filter(F.col(text_col).isNotNull()).select(id_col).join(known, id_col, "left")
           .select(id_col, F.coalesce("label", F.lit(-1)).alias("label")).withColumn("draw", F.xxhash64(id_col)))
    drawn = [ids.filter(c).orderBy("draw", id_col).limit(sample_rows) for c in ("label >= 0", "label < 0")]
    features = F.arrow_udf(_features, "binary")
    rows = (docs.join(F.broadcast(drawn[0].unionByName(drawn[1]).drop("draw")), id_col)
            .select("label", features(F.substring(text_col, 1, excerpt)).alias("text"), _metadata(docs).alias("meta"), F.xxhash64(id_col).alias("draw"))
            .toArrow().combine_chunks().sort_by("draw"))
    label = rows["label"].to_numpy()
    if min((label == 0).sum(), (label == 1).sum()) < 10:
        return None
    text = np.frombuffer(b"".join(rows["text"].to_pylist()), np.float32).reshape(len(label), -1).astype(float)
    return co_train(text, metadata_features(rows["meta"].combine_chunks()), label)


def _features(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in text_features(texts).astype(np.float32)], pa.binary())


def quality_scores(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text",
                   least: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (chance of good quality), the scores of both views,
    and ``kept`` (a score of ``least`` or more).

    A null text is judged as an empty one, null metadata as a value of its own. Without a model every
    score is null and every document is kept. Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "struct<score:double,text_score:double,metadata_score:double>"

    @F.arrow_udf(kind)
    def judge(texts: pa.Array, meta: pa.Array) -> pa.Array:
        if shared.value is None:
            columns = [pa.nulls(len(texts), pa.float64())] * 3
        else:
            columns = [np.zeros(0)] * 3
            for a in range(0, len(texts), 2000):
                part = shared.value.scores(text_features(texts[a:a + 2000]), metadata_features(meta[a:a + 2000]))
                columns = [np.append(c, p) for c, p in zip(columns, part, strict=True)]
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], ["score", "text_score", "metadata_score"])

    judged = docs.select(F.col(id_col).alias("doc_id"), judge(F.col(text_col), _metadata(docs)).alias("j"))
    return judged.select("doc_id", "j.*").withColumn("kept", F.coalesce(F.col("score") >= least, F.lit(True)))
