"""Document quality from two views that teach each other.

One classifier sees what a text is made of, the other only its page metadata:
source, language and length.  In each round both label the texts they are surest
of, and each learns from what the other labelled.  Finally both are calibrated on
labelled texts that neither has learned from, and their log-odds are combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.toxicity import held_out
from orderflow.session import load

#: Rows to learn from: at most so many with a label, half of them of each kind, and as many without.
SAMPLE_ROWS = 4000
ROUNDS = 5
_SURE = 100  # texts of each class that a view labels in a round
_SLOTS = 64  # sources and languages are hashed into so many columns
_FOLD = bytes(97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else 32 if b in b" \t\n\r\x0b\x0c" else 33 for b in range(256))


def content_features(texts: pd.Series) -> np.ndarray:
    """What each whole text is made of: shares of capitals, digits, signs, distinct words and distinct lines."""
    rows = []
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        kinds, words, lines = data.translate(_FOLD), data.split(), data.split(b"\n")
        size, n = max(len(data), 1), max(len(words), 1)
        shares = [kinds.count(c) / size for c in (b"A", b"0", b"!")]
        distinct = len(set(words)) / n**0.8  # vocabularies grow more slowly than texts
        rows.append([*shares, np.sqrt(shares[0]), np.sqrt(shares[2]), distinct, len(set(lines)) / len(lines), np.log(size / n), min(n, 50) / 50])
    return np.array(rows, dtype=float).reshape(-1, 9)


def metadata_features(pages: pd.DataFrame) -> np.ndarray:
    """Length, and hashed source and language, of each row (source, lang, n_chars)."""
    out = np.zeros((len(pages), _SLOTS + 2))
    size = np.log1p(pages["n_chars"].fillna(0).clip(lower=0).to_numpy(dtype=float))
    out[:, 0], out[:, 1] = size, size**2 / 10
    for name in ("source", "lang"):
        slots = [2 + crc32(f"{name}:{v}".encode()) % _SLOTS for v in pages[name]]
        out[np.arange(len(pages)), slots] = 1
    return out


class LogisticView:
    """Ridge logistic regression on standardised features."""

    def __init__(self, features: np.ndarray):
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
        self.weights = np.zeros(features.shape[1] + 1)

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((features - self.mean) / self.scale, -8, 8), np.ones(len(features))])

    def fit(self, features: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> None:
        """``counts`` says how many texts each row stands for."""
        x, self.weights = self._design(features), np.zeros_like(self.weights)
        for _ in range(15):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            hessian = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
            self.weights -= np.linalg.solve(hessian, x.T @ (counts * (p - labels)) + self.weights)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self._design(features) @ self.weights, -30, 30)


def co_train(views: list[np.ndarray], labels: np.ndarray, rounds: int = ROUNDS, stands_for: tuple[float, float] = (1.0, 1.0)) -> tuple[list[LogisticView], LogisticView]:
    """Two classifiers and their calibrated combination; ``labels`` is -1 where unknown.

    A fifth of the labelled rows of each kind only serves the calibration.
    ``stands_for`` says how many labelled texts each bad and each good row was
    drawn from.
    """
    apart = np.sort(np.concatenate([np.flatnonzero(labels == kind)[::5] for kind in (0, 1)]))
    known = np.setdiff1d(np.flatnonzero(labels >= 0), apart)
    counts = np.where(labels < 0, 1.0, np.array(stands_for)[np.maximum(labels, 0)])
    taught = [{int(i): int(labels[i]) for i in known} for _ in views]
    models = [LogisticView(v) for v in views]
    for turn in range(rounds + 1):
        for model, view, lesson in zip(models, views, taught):
            rows = np.array(sorted(lesson), dtype=np.int64)
            model.fit(view[rows], np.array([lesson[i] for i in rows], dtype=float), counts[rows])
        if turn == rounds:
            break
        for k, (model, view) in enumerate(zip(models, views)):
            odds = model.log_odds(view)
            free = np.array([i for i in np.flatnonzero(labels < 0) if i not in taught[1 - k]], dtype=np.int64)
            order = free[np.argsort(odds[free], kind="stable")]
            taught[1 - k] |= {int(i): 0 for i in order[:_SURE] if odds[i] < -2} | {int(i): 1 for i in order[-_SURE:] if odds[i] > 2}
    both = np.column_stack([m.log_odds(v) for m, v in zip(models, views)])
    final = LogisticView(both)
    final.fit(both[apart], labels[apart].astype(float), counts[apart])
    return models, final


def _scorer(shared) -> Column:
    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        models, final = shared.value
        for texts, source, lang, n_chars in batches:
            pages = pd.DataFrame({"source": source, "lang": lang, "n_chars": n_chars})
            views = (content_features(texts), metadata_features(pages))
            both = np.column_stack([m.log_odds(v) for m, v in zip(models, views)])
            yield pd.Series(1 / (1 + np.exp(-final.log_odds(both))))

    return score


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (with doc_id, text, source, lang, n_chars) with ``quality_score``, higher for better texts.

    ``labels`` has rows (doc_id, quality) with 1 for good.  Up to
    ``SAMPLE_ROWS`` labelled rows, half of them of each kind, and as many others,
    in an order drawn from their ids, are learned from; every text is scored
    whole.  The scores are calibrated for the shares of both kinds among all
    labels.  Null metadata is a value of its own, a null text reads as empty.
    With fewer than five labelled texts of either kind every score is 0.5.
    """
    order = F.xxhash64("doc_id")
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    totals = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    bad, good = (known.where(F.col("quality") == kind).orderBy(order, "doc_id").limit(SAMPLE_ROWS // 2) for kind in (0, 1))
    marked = bad.unionByName(good)
    others = docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "anti").orderBy(order, "doc_id").limit(SAMPLE_ROWS)
    chosen = marked.unionByName(others.select("doc_id", F.lit(-1).alias("quality")))
    sample = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "source", "lang", "n_chars", "quality").toPandas()
    sample = sample.sort_values("doc_id", ignore_index=True)
    quality = sample["quality"].to_numpy(dtype=np.int64)
    if min((quality == 0).sum(), (quality == 1).sum()) < 5:
        return docs.withColumn("quality_score", F.lit(0.5))
    stands_for = tuple(max(totals[kind] / (SAMPLE_ROWS // 2), 1.0) for kind in (0, 1))
    learned = co_train([content_features(sample["text"]), metadata_features(sample)], quality, stands_for=stands_for)
    shared = docs.sparkSession.sparkContext.broadcast(learned)
    return docs.withColumn("quality_score", _scorer(shared)("text", "source", "lang", "n_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is worth training on."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "source", "lang", "n_chars")
    scored = score_quality(docs, load(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
