"""Language-model scores against plain counts, sums of probabilities and held-out texts, on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from orderflow.llm import text_likelihood


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "id long, text string, score string")


def two_languages(rng, texts):
    """Texts whose next word depends on the words before it: each keeps to one of two word lists."""
    lists = [[f"{c}{k}" for k in range(40)] for c in ("ba", "du")]
    return [" ".join(rng.choices(rng.choice(lists), k=rng.randrange(1, 60))) for _ in range(texts)]


@pytest.mark.parametrize("held", [3, text_likelihood.HELD])
def test_base_scores_match_plain_counts(spark, monkeypatch, held):
    monkeypatch.setattr(text_likelihood, "HELD", held)
    training = ["The cat é", "the THE dog É", None, "", "a\x0bb\tc", "cat " * 50]
    texts = [*training, "unseen cat unseen", "z" * 50_000, "the " * 20_000]
    tokens = {t: text_likelihood.tokens_of(t) for t in texts}
    counts = Counter(w for t in training for w in tokens[t])
    total, distinct = sum(counts.values()), len(counts)
    found = text_likelihood.score_texts(frame(spark, texts), frame(spark, training)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = tokens[texts[row["id"]]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert -math.inf < row["score"] < 0


def test_the_network_predicts_held_out_texts_better_than_counts(spark):
    rng = random.Random(3)
    found = text_likelihood.score_texts(frame(spark, two_languages(rng, 60)), frame(spark, two_languages(rng, 1500))).toPandas()
    assert found["score"].sum() > found["base_score"].sum() + 0.1 * found["n_tokens"].sum()


def test_probabilities_add_up_to_one():
    words = [(text_likelihood.END, 5), *((b"w%d" % k, 300 - k) for k in range(300))]
    endings = pd.DataFrame([(w[-2:], n, 1) for w, n in words], columns=["ending", "tokens", "words"]).groupby("ending", as_index=False).sum()
    vocabulary = text_likelihood.Vocabulary.of(pd.DataFrame(words, columns=["word", "n"]), endings)
    assert vocabulary.tokens.sum() == vocabulary.total == sum(n for _, n in words) and vocabulary.words.sum() == 301
    outputs = len(vocabulary.tokens)
    net = text_likelihood.Network.new(np.full(outputs, 1 / outputs))
    net.outputs += np.random.default_rng(1).normal(0, 1, net.outputs.shape).astype(np.float32)
    chances = 10 ** net.log_chances(np.tile([3, 1, 2], (outputs, 1)), np.arange(outputs))
    assert chances.sum() == pytest.approx(1, abs=1e-5)


def test_nothing_to_learn_from(spark):
    none = frame(spark, [])
    assert text_likelihood.score_texts(none, none).count() == 0
    row = text_likelihood.score_texts(frame(spark, ["two words"]), none).first()
    assert row["n_tokens"] == 3 and row["n_known"] == 0 and row["base_score"] == pytest.approx(0) and row["score"] < 0


@pytest.mark.parametrize("texts", [3, 300])
def test_every_training_text_is_read_once_whatever_their_number(spark, monkeypatch, texts):
    monkeypatch.setattr(text_likelihood, "ALL_TOKENS", 100, raising=False)
    read = spark.sparkContext.accumulator(0)
    learner = text_likelihood._learner

    def counting(vocabulary, network):
        train = learner(vocabulary, network)

        def counted(batches):
            for learned in train(batches):
                read.add(int(learned["tokens"].sum()))
                yield learned

        return counted

    monkeypatch.setattr(text_likelihood, "_learner", counting)
    training = [f"w{k} is text {k}" for k in range(texts)]
    text_likelihood.score_texts(frame(spark, ["one"]), frame(spark, training)).count()
    assert read.value == 5 * texts
