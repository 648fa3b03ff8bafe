"""Toxicity from the nearest labelled examples, with the examples as evidence.

Texts are compared by the cosine of their TF-IDF vectors.  The labelled examples
lie in an inverted index in blocks; each term keeps its largest weight in every
block.  These maxima bound the cosine of a whole block from above, so blocks that
can't hold one of the nearest examples are skipped and the result stays exact.

The vocabulary holds word beginnings that are significantly more common in toxic
examples.  Beginnings catch inflected and compound forms.  All other
words together are one more term of fixed weight, so that a text with one telling
word is close to ordinary texts and not to those full of such words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import load

#: Labelled texts the index is built from: at most so many of each label.
EXAMPLES_PER_LABEL = 2000
MAX_TERMS = 4096
_STEMS = (4, 5)  # lengths of word beginnings, in bytes
_Z = 5.0  # standard errors by which a term must be more common in toxic examples
_OTHER = ""  # the term that stands for all other words
_OTHER_WEIGHT = 12.0  # as much as two or three telling words
_BLOCK = 128
NEIGHBOURS = 15
_FOLD = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def folded(text: str | None) -> str:
    """Lower-cased words with a space before each; a character stands for a byte of UTF-8.

    Only spaces separate words afterwards, and letters beyond ASCII count as
    letters, so that a term is found by plain string search.
    """
    return (b" " + (text or "").lower().encode("utf-8", "replace").translate(_FOLD)).decode("latin-1")


def term_counts(text: str | None) -> Counter:
    """How often each word beginning occurs in a text."""
    counts: Counter = Counter()
    for word, n in Counter(folded(text).split(" ")).items():
        for k in _STEMS:
            if len(word) >= k:
                counts[word[:k]] += n
    return counts


@dataclass
class ExampleIndex:
    """Postings by term and block: ``starts[term * blocks + block]`` is where they begin."""

    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    votes: np.ndarray  # how many labelled texts each example stands for
    base: float  # share of toxic texts among all labelled ones
    blocks: int = 0
    starts: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=np.int64))
    example: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    weight: np.ndarray = field(default_factory=lambda: np.zeros(0))
    block_max: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and unit-length TF-IDF weights."""
        terms = np.array(sorted(counts), dtype=np.int64)
        weights = np.array([counts[t] for t in terms], dtype=float) * self.idf[terms]
        return terms, weights / (np.linalg.norm(weights) or 1.0)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest cosine above 0, ties to the earlier one, and their cosines."""
        bounds = weights @ self.block_max[terms]
        best, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] <= cosines[-1] + 1e-12:
                break
            scores = np.zeros(_BLOCK)
            for slot, w in zip(terms * self.blocks + block, weights):
                low, high = self.starts[slot], self.starts[slot + 1]
                scores[self.example[low:high] % _BLOCK] += w * self.weight[low:high]
            hit = np.flatnonzero(scores)
            best, cosines = np.concatenate([best, hit + block * _BLOCK]), np.concatenate([cosines, scores[hit]])
            order = np.lexsort((best, -cosines))[:k]
            best, cosines = best[order], cosines[order]
        return best, cosines


def build_index(examples: pd.DataFrame, totals: dict[int, int]) -> ExampleIndex:
    """Index of (id, text, label) rows; ``totals`` counts all labelled texts by label.

    Equal texts of one label count once, so that copies don't outvote others.
    """
    kept = examples.drop_duplicates(["text", "label"]).reset_index(drop=True)
    counts = [term_counts(t) for t in kept["text"]]
    toxic = kept["label"].to_numpy(dtype=np.int64)
    by_label = [Counter(), Counter()]
    for c, label in zip(counts, toxic):
        by_label[label].update(c.keys())
    n = np.maximum(np.bincount(toxic, minlength=2), 1)

    def standard_errors(term: str) -> float:
        clean, bad = by_label[0][term], by_label[1][term]
        share = (clean + bad) / n.sum()
        return (bad / n[1] - clean / n[0]) / np.sqrt(max(share * (1 - share), 1e-9) * (1 / n[0] + 1 / n[1]))

    scored = sorted(((-standard_errors(t), t) for t, c in by_label[1].items() if c >= 3))
    chosen = [*(t for z, t in scored[:MAX_TERMS] if -z >= _Z), _OTHER]
    df = np.array([by_label[0][t] + by_label[1][t] for t in chosen])
    idf = np.log((1 + n.sum()) / (1 + df))
    idf[-1] = _OTHER_WEIGHT
    labelled = max(sum(totals.values()), 1)
    votes = np.array([totals.get(k, 0) / n[k] for k in (0, 1)])
    index = ExampleIndex({t: k for k, t in enumerate(chosen)}, idf, kept["id"].to_numpy(), toxic, votes[toxic], totals.get(1, 0) / labelled)
    vectors = [index.vector({index.terms[t]: v for t, v in {**c, _OTHER: 1}.items() if t in index.terms}) for c in counts]
    # Equal vectors tie, and ties go to the earlier example: the first few of each are enough.
    # Sorted by terms, similar examples share blocks, which makes the bounds tight.
    seen: Counter = Counter()
    order = []
    for i in sorted(range(len(vectors)), key=lambda i: (tuple(vectors[i][0]), i)):
        same = (vectors[i][0].tobytes(), vectors[i][1].round(12).tobytes())
        seen[same] += 1
        if seen[same] <= NEIGHBOURS:
            order.append(i)
    index.ids, index.labels, index.votes = index.ids[order], index.labels[order], index.votes[order]
    index.blocks = len(order) // _BLOCK + 1
    term = np.concatenate([vectors[i][0] for i in order] or [np.zeros(0, dtype=np.int64)])
    index.example = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
    index.weight = np.concatenate([vectors[i][1] for i in order] or [np.zeros(0)])
    slot = term * index.blocks + index.example // _BLOCK
    by_slot = np.argsort(slot, kind="stable")
    index.example, index.weight = index.example[by_slot], index.weight[by_slot]
    index.starts = np.searchsorted(slot[by_slot], np.arange(len(chosen) * index.blocks + 1))
    index.block_max = np.zeros(len(chosen) * index.blocks)
    np.maximum.at(index.block_max, slot[by_slot], index.weight)
    index.block_max = index.block_max.reshape(len(chosen), index.blocks)
    return index


def _scorer(shared, doubt: float) -> Column:
    @F.pandas_udf("score double, similarity double, evidence array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index: ExampleIndex = shared.value

        stems = ahocorasick.Automaton()
        for term, number in index.terms.items():
            if term != _OTHER:
                stems.add_word(f" {term}", number)
        stems.make_automaton()

        def judge(text: str | None) -> tuple[float, float, np.ndarray]:
            counts = Counter(number for _, number in stems.iter(folded(text))) if len(stems) else {}
            near, cosines = index.nearest(*index.vector({**counts, index.terms[_OTHER]: 1})) if counts else (np.zeros(0, dtype=np.int64), np.zeros(0))
            votes = cosines * index.votes[near]
            # The base rate votes as well, with ``doubt`` times the weight of a typical example.
            prior = doubt * (index.votes[near].mean() if len(near) else 1.0)
            value = (votes @ index.labels[near] + prior * index.base) / (votes.sum() + prior)
            return float(value), float(cosines[0]) if len(near) else 0.0, index.ids[near]

        for texts in batches:
            yield pd.DataFrame([judge(t) for t in texts], columns=["score", "similarity", "evidence"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, texts: DataFrame, text: str = "text", doubt: float = 0.5) -> DataFrame:
    """``docs`` with ``toxicity``: (score, similarity, evidence).

    ``labels`` has rows (id, label), with 1 for toxic, and ``texts`` the texts
    they are about, as (id, text); ids are integers.  The score is the vote of
    the nearest examples, each weighted by its cosine and by how many labelled
    texts it stands for, drawn towards the share of toxic texts among all
    labelled ones.  ``evidence`` lists the ids of these examples, the nearest
    first.  A null or empty text, or one without telling words, scores that
    share.  Labels other than 0 and 1, and those without a text, are left out.

    Up to ``EXAMPLES_PER_LABEL`` examples of each label, in an order drawn from
    their ids, reach the driver and then every task; all texts are scored whole.
    The examples are chosen by id alone, so that no other text is moved.
    """
    usable = texts.where(F.col("text").isNotNull()).select("id", "text")
    known = labels.where(F.col("label").isin(0, 1)).select("id", F.col("label").cast("int").alias("label")).join(usable.select("id"), "id", "left_semi")
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    by_label = [known.where(F.col("label") == k).distinct().orderBy(F.xxhash64("id"), "id").limit(EXAMPLES_PER_LABEL) for k in (0, 1)]
    examples = usable.join(F.broadcast(by_label[0].unionByName(by_label[1])), "id").select("id", "text", "label").toPandas()
    index = build_index(examples.sort_values(["id", "label", "text"]), totals)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    return docs.withColumn("toxicity", _scorer(shared, doubt)(text))


def training_labels(labels: DataFrame) -> DataFrame:
    """Toxicity labels as (id, label), without the third held out for testing."""
    return labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")).where(~held_out(F.col("id")))


def held_out(key: Column) -> Column:
    """Whether a document is kept for testing: a fixed third of all ids."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, judged by the most similar labelled documents."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    scored = score_toxicity(docs, training_labels(load(spark, data_dir, "labels")), texts)
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"), "toxicity.evidence")
