"""Likelihood of texts under a small neural language model.

The model is log-bilinear: the vectors of the last three words, each weighted by
its distance, add up to a prediction, and its product with the vector of a word
scores that word.  It is trained with noise-contrastive estimation, which tells real
next words from drawn ones and needs no sum over the vocabulary.  To score texts,
whole batches are multiplied with all output vectors, and a softmax gives
normalised probabilities.

The commonest words have an output of their own.  All others share one with the
words of the same ending, and their part of it follows from their count.  Counts
cover every training text.  Training reads every text too and runs in all tasks at once: each
starts from the same weights and learns from its own texts, and the results are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import text_slices
from orderflow.session import load, written

#: Words with an output, and with an input vector.
OUTPUTS, INPUTS = 128, 8192
#: Every task holds the counts of words that make up one in so many tokens, which are so many words at most; others are joined.
HELD = 1_000_000
ENDINGS = 48
CONTEXT, WIDTH = 3, 32
#: Each round of training reads a part of its own, and all rounds together every text once.
ROUNDS = 2
END = b""

_BATCH, _NOISE, _RATE = 1024, 64, 0.1
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then ``END``."""
    return [*(text.encode("utf-8", "replace").translate(_LOWER).split() if text else ()), END]


@dataclass
class Vocabulary:
    """``ranks`` of the held words by count; arrays by rank; ``endings`` has the class of common last two bytes."""

    ranks: dict[bytes, int]
    counts: np.ndarray
    endings: dict[bytes, int]
    inputs: np.ndarray
    outputs: np.ndarray
    #: Training tokens, distinct ones, and for each output its tokens and distinct words.
    total: int
    distinct: int
    tokens: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, held: pd.DataFrame, endings: pd.DataFrame) -> Vocabulary:
        """``held`` has (word, n), ``END`` first and common words next; ``endings`` has (ending, tokens, words) of all."""
        if held.empty:
            held = pd.DataFrame({"word": [END], "n": [0]})
        ranks, counts = {w: k for k, w in enumerate(held["word"])}, held["n"].to_numpy(dtype=np.int64)
        own = min(OUTPUTS, len(ranks))
        left = {e: [int(t), int(w)] for e, t, w in endings.itertuples(index=False)}
        for word, n in zip(held["word"][:own], counts):
            if n:
                left[word[-2:]][0] -= int(n)
                left[word[-2:]][1] -= 1
        common = sorted(left, key=lambda e: (-left[e][0], e))[: ENDINGS - 1]
        classes = {e: k for k, e in enumerate(common, 1)}
        tokens, words = np.zeros(own + ENDINGS, dtype=np.int64), np.zeros(own + ENDINGS, dtype=np.int64)
        tokens[:own], words[:own] = counts[:own], 1
        for ending, (t, w) in left.items():
            tokens[own + classes.get(ending, 0)] += t
            words[own + classes.get(ending, 0)] += w
        by_ending = np.array([classes.get(w[-2:], 0) for w in ranks], dtype=np.int64)
        places = np.arange(len(ranks))
        return cls(
            ranks, counts, classes, np.where(places < INPUTS, places, INPUTS + by_ending), np.where(places < own, places, own + by_ending),
            int(endings["tokens"].sum()), int(endings["words"].sum()), tokens, words,
        )

    def encode(self, texts: Sequence[str | None]) -> Encoded:
        """The tokens of several texts as numbers."""
        split = [tokens_of(t) for t in texts]
        flat = [w for words in split for w in words]
        ranks = np.fromiter(map(self.ranks.get, flat, repeat(-1)), dtype=np.int64, count=len(flat))
        rare = np.flatnonzero(ranks < 0)
        endings = np.fromiter((self.endings.get(flat[i][-2:], 0) for i in rare), dtype=np.int64, count=len(rare))
        inputs, outputs = self.inputs[ranks], self.outputs[ranks]
        inputs[rare], outputs[rare] = INPUTS + endings, len(self.tokens) - ENDINGS + endings
        lengths = np.array([len(words) for words in split])
        places = np.arange(len(flat)) + CONTEXT * np.repeat(np.arange(1, len(split) + 1), lengths)
        padded = np.full(len(flat) + CONTEXT * len(split), INPUTS + ENDINGS)
        padded[places] = inputs
        contexts = np.stack([padded[places - k] for k in range(1, CONTEXT + 1)], axis=1)
        return Encoded(flat, ranks, rare, contexts, outputs, np.cumsum(lengths) - lengths)


@dataclass
class Encoded:
    """``rare`` are the places of tokens without a held count, ``starts`` the first token of each text."""

    flat: list[bytes]
    ranks: np.ndarray
    rare: np.ndarray
    contexts: np.ndarray
    outputs: np.ndarray
    starts: np.ndarray


@dataclass
class Network:
    """Vectors of context words, weights of the distances, vectors and biases of the outputs."""

    inputs: np.ndarray
    distances: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def new(cls, chances: np.ndarray, seed: int = 7) -> Network:
        """Weights that predict ``chances`` whatever the context."""
        vectors = np.random.default_rng(seed).normal(0, 0.3, (INPUTS + ENDINGS + 1, WIDTH))
        return cls(*(a.astype(np.float32) for a in (vectors, np.ones((CONTEXT, WIDTH)), np.zeros((len(chances), WIDTH)), np.log(chances))))

    def arrays(self) -> list[np.ndarray]:
        return [self.inputs, self.distances, self.outputs, self.biases]

    def log_chances(self, contexts: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Decimal logarithm of the normalised probability of each output after its context."""
        weighted = self.inputs * self.distances[:, None, :]
        vectors, biases = (np.float32(np.log2(np.e)) * a for a in (self.outputs.T, self.biases))  # powers of 2 are the fastest
        found = np.empty(len(outputs))
        for k in range(0, len(outputs), 1024):
            predicted = sum(np.take(w, contexts[k : k + 1024, i], axis=0) for i, w in enumerate(weighted))
            scores = predicted @ vectors
            scores += biases
            scores -= scores.max(axis=1, keepdims=True)
            own = scores[np.arange(len(scores)), outputs[k : k + 1024]]
            found[k : k + 1024] = own - np.log2(np.exp2(scores, out=scores).sum(axis=1))
        return found / np.log2(10)

    def learn(self, contexts: np.ndarray, outputs: np.ndarray, chances: np.ndarray, rng: np.random.Generator, squares: list[np.ndarray]) -> None:
        """One step of noise-contrastive estimation; all pairs of the batch share the drawn outputs.

        ``squares`` are the sums of squared gradients, which set the rate of each weight.
        """
        noise = np.searchsorted(np.cumsum(chances), rng.random(_NOISE) * chances.sum() * 0.999999)
        context = self.inputs[contexts]
        predicted = (context * self.distances).sum(axis=1)
        usual = (np.log(_NOISE * chances)).astype(np.float32)
        real = 1 / (1 + np.exp((predicted * self.outputs[outputs]).sum(axis=1) + self.biases[outputs] - usual[outputs]))
        drawn = -1 / (1 + np.exp(usual[noise] - self.biases[noise] - predicted @ self.outputs[noise].T))
        back = (real[:, None] * self.outputs[outputs] + drawn @ self.outputs[noise])[:, None, :]
        rows = np.concatenate([outputs, noise])
        self._move(0, contexts.ravel(), (back * self.distances).reshape(-1, WIDTH), squares)
        self._move(1, np.arange(CONTEXT), (back * context).sum(axis=0), squares)
        self._move(2, rows, np.concatenate([real[:, None] * predicted, drawn.T @ predicted]), squares)
        self._move(3, rows, np.concatenate([real, drawn.sum(axis=0)]), squares)

    def _move(self, which: int, rows: np.ndarray, gradient: np.ndarray, squares: list[np.ndarray]) -> None:
        order = np.argsort(rows.astype(np.int16), kind="stable")  # short numbers are sorted in linear time
        first = np.flatnonzero(np.diff(rows[order], prepend=-1))
        moved, total = rows[order][first], np.add.reduceat(gradient[order], first, axis=0) / _BATCH
        squares[which][moved] += total**2
        self.arrays()[which][moved] += _RATE * total / np.sqrt(squares[which][moved])


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(word, n) of the texts, in parts of about a million words."""
    counted: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counted.update(tokens_of(text))
            if len(counted) > 1_000_000:
                yield pd.DataFrame(counted.items(), columns=["word", "n"])
                counted = Counter()
    yield pd.DataFrame(counted.items(), columns=["word", "n"])


def _learner(vocabulary, network):
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The weights after learning from a task's texts, and the number of tokens."""
        words: Vocabulary = vocabulary.value
        net = Network(*(a.copy() for a in network.value.arrays()))
        squares = [np.full_like(a, 1e-8) for a in net.arrays()]
        rng, learned = np.random.default_rng(11), 0
        chances = (words.tokens + 0.5) / (words.tokens + 0.5).sum()
        for batch in batches:
            for part in text_slices(batch["text"]):
                encoded = words.encode(batch["text"].iloc[part])
                mixed = rng.permutation(len(encoded.outputs))
                for k in range(0, len(mixed), _BATCH):
                    chosen = mixed[k : k + _BATCH]
                    net.learn(encoded.contexts[chosen], encoded.outputs[chosen], chances, rng, squares)
                learned += len(mixed)
        if learned:
            weights = np.concatenate([a.ravel() for a in net.arrays()]) * np.float32(learned)
            yield pd.DataFrame({"weights": [weights.tobytes()], "tokens": [learned]})

    return train


def _total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sums of weights and tokens."""
    weights, tokens = None, 0
    for batch in batches:
        for w, t in zip(batch["weights"], batch["tokens"]):
            weights = np.frombuffer(w, dtype=np.float32) + (0 if weights is None else weights)
            tokens += t
    if tokens:
        yield pd.DataFrame({"weights": [weights.tobytes()], "tokens": [tokens]})


def train(texts: DataFrame, vocabulary: Vocabulary) -> Network:
    """A network that has learned from the column ``text``, in all tasks at once."""
    context = texts.sparkSession.sparkContext
    net = Network.new((vocabulary.tokens + 0.5) / (vocabulary.tokens + 0.5).sum())
    shared = context.broadcast(vocabulary)
    for turn in range(ROUNDS):
        chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        learned = written(chosen.mapInPandas(_learner(shared, context.broadcast(net)), "weights binary, tokens long"), "trained-weights")
        while (count := learned.count()) > 4:  # so that the sums of few tasks reach the driver
            learned = written(learned.repartition(count // 16 + 1).mapInPandas(_total, "weights binary, tokens long"), "trained-weights")
        sums = pd.concat(_total([learned.toPandas()]), ignore_index=True) if count else None
        if sums is None:
            continue
        mean = np.frombuffer(sums["weights"][0], dtype=np.float32) / np.float32(sums["tokens"][0])
        ends = np.cumsum([a.size for a in net.arrays()])[:-1]
        net = Network(*(part.reshape(a.shape) for part, a in zip(np.split(mean, ends), net.arrays())))
    return net


def _scorer(vocabulary, network) -> Column:
    @F.pandas_udf("n_tokens long, n_known long, base double, score double, words array<binary>, times array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words: Vocabulary = vocabulary.value
        net: Network = network.value
        counts = np.append(words.counts, 0)  # rank -1: no count is held, and the logarithm is added later
        log_counts = np.append(np.log10(words.counts + 0.5), 0.0)
        log_total = np.log10(words.total + 0.5 * (words.distinct + 1))
        own = len(words.tokens) - ENDINGS
        log_output = np.log10(words.tokens + 0.5 * (words.words + 1))
        for texts in batches:
            rows = []
            for part in text_slices(texts):
                encoded = words.encode(texts.iloc[part])
                logs = log_counts[encoded.ranks]
                chances = net.log_chances(encoded.contexts, encoded.outputs)
                chances += np.where(encoded.outputs < own, 0.0, logs - log_output[encoded.outputs])
                values = [np.add.reduceat(a, encoded.starts) for a in ((counts[encoded.ranks] > 0).astype(np.int64), logs - log_total, chances)]
                lengths = np.diff(np.append(encoded.starts, len(encoded.flat)))
                bounds = np.searchsorted(encoded.rare, np.append(encoded.starts, len(encoded.flat)))
                for k, row in enumerate(zip(lengths, *values)):
                    rare = Counter(encoded.flat[i] for i in encoded.rare[bounds[k] : bounds[k + 1]])
                    rows.append((*row, list(rare), list(rare.values())))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "words", "times"])

    return score


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """How likely each text of ``docs``, (id, text), is to a model of the column ``text`` of ``training``.

    Tokens are words between ASCII white space, A-Z in lower case, and one end for
    each text; a null text is empty.  Returned for each row: ``id``; ``n_tokens``;
    ``n_known``, those that occur in training; ``train_tokens``; ``base_score``, the
    decimal logarithm of the probability by smoothed counts alone; ``score``, that by the
    network.  A word that never occurs in training counts as half a word.  Without
    training texts both scores rest on that alone.  Other columns are ignored.
    """
    spark = docs.sparkSession
    counts = written(training.select("text").mapInPandas(_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    endings = counts.groupBy(F.substring("word", -2, 2).alias("ending")).agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).toPandas()
    common = (F.col("n") >= int(endings["tokens"].sum()) / HELD) | (F.octet_length("word") == 0)
    held = counts.where(common).toPandas().sort_values(["n", "word"], ascending=[False, True]).sort_values("word", key=lambda w: w.str.len() > 0, kind="stable", ignore_index=True)
    vocabulary = Vocabulary.of(held, endings)
    network = train(training.select("text"), vocabulary)
    scorer = _scorer(spark.sparkContext.broadcast(vocabulary), spark.sparkContext.broadcast(network))
    scored = written(docs.select("id", F.monotonically_increasing_id().alias("row"), scorer("text").alias("s")).select("id", "row", "s.*"), "text-scores")
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select("row", F.col("w.words").alias("word"), "w.times")
    found = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known")
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def held_out(doc_id: str) -> Column:
    """Whether a document is kept out of training: about one in five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 1, F.lit(False))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of each document by a model of four fifths of them."""
    docs = load(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    scores = score_texts(docs, docs.where(~held_out("id")))
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
