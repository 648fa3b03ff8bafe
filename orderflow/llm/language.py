"""Language of a text by a small convolutional network over its bytes.

Letters are read as a few dozen byte classes.  Filters of two, three and four
bytes slide over windows of fixed length; each filter's largest response in a
window feeds a softmax over the languages.  A text's prediction is the mean over
all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.batches import text_slices
from orderflow.session import load

#: Texts to learn from: at most so many for each language.
TEXTS_PER_LANGUAGE = 300
LENGTH = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"

_CLASSES = 64
# a-z are 1 to 26, everything else in ASCII is 0; continuation bytes keep five bits, lead bytes two.
_CLASS = bytes(b - 96 if 97 <= b <= 122 else 0 if b < 128 else 27 + b % 32 if b < 192 else 59 + b // 16 % 4 for b in range(256))


def windows(text: str | None) -> np.ndarray:
    """The byte classes of a whole text in rows of ``LENGTH``, the last one filled with 0.

    Everything between letters shrinks to a single 0.
    """
    classes = b"\0".join((text or "").lower().encode("utf-8", "replace").translate(_CLASS).replace(b"\0", b" ").split(b" "))
    while b"\0\0" in classes:
        classes = classes.replace(b"\0\0", b"\0")
    rows = max(1, -(-len(classes) // LENGTH))
    return np.frombuffer(classes.ljust(rows * LENGTH, b"\0"), dtype=np.uint8).reshape(rows, LENGTH)


@dataclass
class Network:
    """``filters[width][offset, class, filter]`` are the filters' weights, ``output`` those of the softmax."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    output: np.ndarray

    def responses(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, the responses by position, window and filter."""
        classes = np.ascontiguousarray(rows.T).astype(np.int64)
        pairs = classes[:-1] * _CLASSES + classes[1:]
        for width, weights in self.filters.items():
            last = LENGTH - width + 1
            total: np.ndarray | None = None
            for k in range(0, width - 1, 2):  # two offsets at a time, from a table of all pairs
                table = (weights[k][:, None, :] + weights[k + 1][None, :, :]).reshape(-1, weights.shape[2])
                part = np.take(table, pairs[k : k + last], axis=0)
                total = part if total is None else np.add(total, part, out=total)
            if width % 2:
                total += np.take(weights[-1], classes[width - 1 : width - 1 + last], axis=0)
            yield total

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window."""
        hidden = [np.concatenate([r.max(axis=0) for r in self.responses(rows[k : k + 64])], axis=1) for k in range(0, len(rows), 64)]
        return softmax(np.tanh(np.concatenate(hidden)) @ self.output[:-1] + self.output[-1])


def softmax(x: np.ndarray) -> np.ndarray:
    """Rows that sum to 1."""
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], steps: int = 300, batch: int = 64, seed: int = 3) -> Network:
    """Fit the network by gradient descent with momentum, on windows drawn evenly from the languages."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    by_language = [np.concatenate([windows(t) for t, x in zip(texts, labels) if x == language]) for language in languages]
    net = Network(languages, {w: rng.normal(0, 0.3, (w, _CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS}, rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32))
    moments = {w: np.zeros_like(f) for w, f in net.filters.items()}
    output_moment = np.zeros_like(net.output)
    for step in range(steps):
        target = rng.integers(0, len(languages), batch)
        rows = np.stack([by_language[t][rng.integers(0, len(by_language[t]))] for t in target])
        responses = list(net.responses(rows))
        hidden = np.tanh(np.concatenate([r.max(axis=0) for r in responses], axis=1))
        error = softmax(hidden @ net.output[:-1] + net.output[-1])
        error[np.arange(batch), target] -= 1
        error /= batch
        back = (error @ net.output[:-1].T) * (1 - hidden**2)
        rate = 0.5 * (1 - step / steps)
        output_moment = 0.9 * output_moment + np.concatenate([hidden.T @ error, error.sum(axis=0, keepdims=True)])
        net.output -= rate * output_moment
        for k, (width, r) in enumerate(zip(WIDTHS, responses)):
            place, part = r.argmax(axis=0), back[:, k * FILTERS : (k + 1) * FILTERS]
            change = np.zeros_like(net.filters[width])
            for offset in range(width):
                np.add.at(change[offset], (np.take_along_axis(rows, place + offset, 1), np.arange(FILTERS)[None, :]), part)
            moments[width] = 0.9 * moments[width] + change
            net.filters[width] -= rate * moments[width]
    return net


def _predictor(shared) -> Column:
    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net: Network = shared.value
        for texts in batches:
            rows = []
            for part in text_slices(texts, 1_000_000):
                cut = [windows(t) for t in texts.iloc[part]]
                chances = net.probabilities(np.concatenate(cut))
                starts = np.cumsum([0, *map(len, cut[:-1])])
                means = np.add.reduceat(chances, starts, axis=0) / np.array([len(c) for c in cut])[:, None]
                rows += [(net.languages[m.argmax()], float(min(m.max(), 1.0))) for m in means]
            yield pd.DataFrame(rows, columns=["language", "score"])

    return predict


def identify_languages(docs: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``language``: (language, score).

    ``labelled`` has rows (id, text, language); up to ``TEXTS_PER_LANGUAGE`` of
    each language, in an order drawn from their ids, train the network.  A null
    text or one without letters is ``und`` with score 0, as is every text if
    nothing is labelled.
    """
    known = labelled.where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("id"), "id"))
    chosen = known.select("id", "language").withColumn("_rank", rank).where(F.col("_rank") <= TEXTS_PER_LANGUAGE).select("id", "language").distinct()
    sample = known.join(F.broadcast(chosen), ["id", "language"]).select("text", "language").toPandas()
    none = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if sample.empty:
        return docs.withColumn("language", none)
    shared = docs.sparkSession.sparkContext.broadcast(train(list(sample["text"]), list(sample["language"])))
    predicted = docs.withColumn("_predicted", _predictor(shared)(text))
    return predicted.withColumn("language", F.when(F.col(text).rlike(r"\p{L}"), F.col("_predicted")).otherwise(none)).drop("_predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labelled = docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("language"))
    found = identify_languages(docs.select("doc_id", "text"), labelled)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.language").alias("lang_pred"), F.col("language.score").alias("score"))
