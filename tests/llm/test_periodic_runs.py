"""Periodic runs against a search of every lag, on made-up words."""

import random

import numpy as np
from pyspark.sql import functions as F

from orderflow.llm import periodic_runs


def runs_by_every_lag(words):
    found = []
    for lag in range(1, len(words) // 4 + 1):
        at = lag
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            run = words[at - lag : end]
            smaller = any(run[r:] == run[:-r] for r in range(1, lag))
            if end > at and len(run) >= max(6, 4 * lag) and not smaller:
                found.append((at - lag, len(run), lag))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(rng, letters, length):
    words = [rng.choice(letters) for _ in range(length)]
    start = rng.randrange(length)
    period = 1 + (length - start) // rng.randrange(3, 9)
    return [words[i] if i < start else words[start + (i - start) % period] for i in range(length)]


def test_runs_match_a_search_of_every_lag():
    rng = random.Random(5)
    for _ in range(600):
        words = looping(rng, "abc"[: rng.randrange(1, 4)], rng.randrange(1, 70))
        found = periodic_runs.find_runs(np.array([ord(w) for w in words]))
        assert [tuple(r) for r in found.tolist()] == runs_by_every_lag(words)


def test_runs_of_texts_stay_apart(spark):
    rng = random.Random(9)
    texts = [" ".join(looping(rng, ["go", "é", "stop.", "Go"], 80)) for _ in range(30)]
    # Neighbouring texts that would continue each other's runs, odd white space, and texts without words.
    texts += ["a a a a a a", "a a a a a a", "b\tb\n b  b\x0bb b", "", None, " \n", "one"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    for row in docs.select("text", periodic_runs.periodic_runs("text").alias("runs")).collect():
        words, runs = (row["text"] or "").split(), row["runs"]
        expected = runs_by_every_lag(words)
        assert list(zip(runs["starts"], runs["lengths"], runs["periods"])) == expected and runs["n_words"] == len(words)
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert runs["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_a_very_long_text_of_one_word(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ha "), F.lit(400_000)).alias("text"))
    row = periodic_runs.run_digests(docs).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 0, 400_000, 1, 400_000_000)


def test_no_texts_and_no_runs(spark):
    docs = spark.createDataFrame([(None, "x y z")], "doc_id long, text string")
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
    row = periodic_runs.run_digests(docs).first()
    assert row["n_runs"] == 0 and row["start"] is None and row["exponent_milli"] is None
