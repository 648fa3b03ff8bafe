"""Runs of words that repeat with a fixed period, such as a phrase said over and over.

Each lag between equal words is a diagonal.  Reading on from word to word, the
latest earlier occurrence of what starts here lengthens the diagonal of its lag
by one; a diagonal that ends after enough matches is a run.  Common words have
very many earlier occurrences, so a word is looked up together with those that
follow it: blocks of 1, 2, 4, ... words find the periods up to their own length
and above half of it.  Within a run such a block last occurred exactly one period
before, which leaves one active diagonal for each word and block length.  The
work grows with n log n, for a text of one word repeated a million times as well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import text_slices

#: A run has at least so many words, and at least so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in an array of word numbers, by start and period.

    The period of a run is its smallest one, and no neighbouring word continues it.
    """
    found = [np.zeros((0, 3), dtype=np.int64)]
    places, labels, size = np.arange(len(words)), words.astype(np.int64), 1
    while len(places):
        order = np.argsort(labels, kind="stable")
        same = np.diff(labels[order]) == 0
        lags = np.zeros(len(places), dtype=np.int64)
        lags[order[1:]] = np.where(same, np.diff(places[order]), 0)
        active = (lags > size // 2) & (lags <= size)
        at, lag = places[active], lags[active]
        if len(at):
            first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(lag) != 0)]))
            last = np.append(first[1:], len(at)) - 1
            start = at[first] - lag[first]
            runs = np.stack([start, at[last] + size - start, lag[first]], axis=1)
            found.append(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])])
        # A block twice as long recurs only where both of its halves do.
        recurs = np.zeros(len(places), dtype=bool)
        recurs[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        numbers = np.full(len(words) + size, -1, dtype=np.int64)
        ranks = np.empty(len(places), dtype=np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(~same)])
        numbers[places[recurs]] = ranks[recurs]
        places = places[recurs]
        places = places[numbers[places + size] >= 0]
        labels = numbers[places] * len(words) + numbers[places + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: pd.Series) -> list[tuple]:
    """(n_words, starts, lengths, periods, collapsed) for each text."""
    split = [t.encode("utf-8", "replace").split() if t else [] for t in texts]
    starts = np.cumsum([0, *(len(w) + 1 for w in split)])
    numbers = np.empty(starts[-1], dtype=np.int64)
    for at, words in zip(starts, split):  # no number occurs in two texts, and each text ends with one of its own
        seen: dict[bytes, int] = {}
        numbers[at : at + len(words)] = [seen.setdefault(w, len(seen)) for w in words]
        numbers[at : at + len(words)] += at
        numbers[at + len(words)] = at + len(words)
    runs = find_runs(numbers)
    gone = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(gone) == 0
    bounds = np.searchsorted(runs[:, 0], starts)
    rows = []
    for k, words in enumerate(split):
        own = runs[bounds[k] : bounds[k + 1]]
        left = [w for w, stays in zip(words, kept[starts[k] :]) if stays] if len(own) else words
        rows.append((len(words), own[:, 0] - starts[k], own[:, 1], own[:, 2], b" ".join(left).decode("utf-8")))
    return rows


def periodic_runs(text: str | Column) -> Column:
    """The runs of a text column: (n_words, starts, lengths, periods, collapsed).

    Words lie between ASCII white space and are numbered from 0.  ``starts``,
    ``lengths`` and ``periods`` describe the runs by start and then period.
    ``collapsed`` joins by single spaces the words that are left when each run
    keeps only its first period.  A null or empty text has no words and no runs.
    A text must fit in memory a few times over.
    """

    @F.pandas_udf("n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def runs(texts: pd.Series) -> pd.DataFrame:
        rows = [row for part in text_slices(texts) for row in _runs_of_texts(texts.iloc[part])]
        return pd.DataFrame(rows, columns=["n_words", "starts", "lengths", "periods", "collapsed"])

    return runs(text)


def run_digests(texts: DataFrame) -> DataFrame:
    """(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256) of (doc_id, text).

    The four numbers describe the longest run, the first of equally long ones;
    they are null without a run.  The exponent is how often the period fits in it,
    in thousandths.  The digests tell whether the runs or the collapsed text changed.
    """
    found = texts.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    runs = F.arrays_zip("starts", "lengths", "periods")
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["starts"], r["lengths"], r["periods"]), F.lit("\n"))), "")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["lengths"].alias("length"), (-r["starts"]).alias("before"), (-r["periods"]).alias("shorter"))))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("starts").cast("bigint").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
