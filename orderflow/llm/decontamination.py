"""Removal of documents that repeat benchmark passages word for word.

Documents are the searched side.  Each batch of documents is a shard: its words
become numbers, and the positions where a benchmark passage could start form a
suffix array, sorted by the words that follow.  Every suffix of every benchmark
item is then found by binary search, as a range of positions.  Overlapping
finds join into the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import text_slices
from orderflow.session import load, written

WINDOW = 10
#: Benchmarks of more words are searched for in several passes of this size.
BLOCK_WORDS = 2_000_000

# Letters A-Z fold to lower case, digits and everything beyond ASCII stay, the rest separates words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_MATCHES = "n_words long, n_hit long, items array<string>, starts array<int>, ends array<int>"


def folded_words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


@dataclass
class Passages:
    """The distinct suffixes of some benchmark items, cut to one window each.

    ``items_of`` has the items that hold each window.
    ``low`` and ``high`` bound the sort keys of all texts that start with the
    window; both are equal but for windows shorter than ``WINDOW``.
    """

    vocabulary: dict[bytes, int]
    items_of: list[list[str]]
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shortest: np.ndarray  # by first word: the length of the shortest window that starts with it


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def passages(items: list[tuple[str, str | None]]) -> Passages:
    """Prepare (item id, text) pairs for the search.  Items without words have no window."""
    vocabulary: dict[bytes, int] = {}
    places: dict[tuple[int, ...], int] = {}
    items_of, length, rows = [], [], []
    for item, text in items:
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in folded_words(text)]
        for start in range(max(1, len(numbers) - WINDOW + 1) if numbers else 0):
            window = numbers[start : start + WINDOW]
            place = places.setdefault(tuple(window), len(rows))
            if place == len(rows):
                items_of.append([])
                length.append(len(window))
                rows.append(window + [0] * (WINDOW - len(window)))
            if item not in items_of[place][-1:]:
                items_of[place].append(item)
    table = np.array(rows, dtype=np.int64).reshape(-1, WINDOW)
    lengths = np.array(length, dtype=np.int64)
    padding = np.arange(WINDOW) >= lengths[:, None]
    shortest = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)
    np.minimum.at(shortest, table[:, 0], lengths)
    return Passages(vocabulary, items_of, lengths, _keys(table), _keys(np.where(padding, 0xFFFFFFFF, table)), shortest)


def search_shard(texts: list[str | None], wanted: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each text starts among all words of the shard, and the finds as (position, length, window)."""
    numbered = [np.fromiter(map(wanted.vocabulary.get, words, repeat(0)), dtype=np.int64, count=len(words)) for words in map(folded_words, texts)]
    bounds = np.cumsum([0, *(len(n) + 1 for n in numbered)])  # a 0 after each text keeps passages within it
    words = np.zeros(bounds[-1] + WINDOW, dtype=np.int64)
    for start, n in zip(bounds, numbered):
        words[start : start + len(n)] = n
    at = np.arange(len(words))
    known = np.minimum.accumulate(np.where(words == 0, at, len(words))[::-1])[::-1] - at  # known words from here on
    suffixes = np.flatnonzero((words > 0) & (known >= wanted.shortest[words]))
    keys = _keys(words[suffixes[:, None] + np.arange(WINDOW)])
    order = np.argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    first, last = np.searchsorted(keys, wanted.low, "left"), np.searchsorted(keys, wanted.high, "right")
    found = np.maximum(last - first, 0)
    query = np.repeat(np.arange(len(found)), found)
    within = np.arange(len(query)) - np.repeat(np.cumsum(found) - found, found)
    return bounds, suffixes[first[query] + within], wanted.length[query], query


def _matches(wanted: Passages, texts: list, items: list, starts: list, ends: list) -> Iterator[tuple]:
    """A row of ``_MATCHES`` for each text; items, starts and ends are what was found before."""
    bounds, position, length, window = search_shard(texts, wanted)
    edges = np.zeros(bounds[-1] + 1, dtype=np.int64)
    np.add.at(edges, position, 1)
    np.add.at(edges, position + length, -1)
    for bound, s, e in zip(bounds, starts, ends):
        np.add.at(edges, bound + np.asarray(s, dtype=np.int64), 1)
        np.add.at(edges, bound + np.asarray(e, dtype=np.int64), -1)
    covered = np.concatenate([[False], np.cumsum(edges) > 0])
    turns = np.flatnonzero(covered[1:] != covered[:-1])
    run_starts, run_ends = turns[::2], turns[1::2]
    cuts = np.searchsorted(run_starts, bounds)
    in_text, held = np.unique(np.stack([np.searchsorted(bounds, position, "right") - 1, window]), axis=1)
    parts = np.searchsorted(in_text, np.arange(len(texts) + 1))
    for k, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
        own = set(items[k]).union(*(wanted.items_of[w] for w in held[parts[k] : parts[k + 1]]))
        s, e = run_starts[low:high] - bounds[k], run_ends[low:high] - bounds[k]
        yield bounds[k + 1] - bounds[k] - 1, int((e - s).sum()), sorted(own), s, e


def _matcher(shared) -> Column:
    """A column function that adds the finds of one block of items to those of earlier blocks."""

    @F.pandas_udf(_MATCHES)
    def match(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, items, starts, ends in batches:
            rows = [row for part in text_slices(texts) for row in _matches(shared.value, *(list(c.iloc[part]) for c in (texts, items, starts, ends)))]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "starts", "ends"])

    return match


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``passages``: (n_words, n_hit, items, starts, ends).

    ``items`` are the sorted ids (as text) of the benchmark items of which some
    window of ten words occurs; ``starts`` and ``ends`` are word offsets of the
    longest matches.  An item of fewer words is one window; one without words
    never matches.  Null and empty texts have no words.  Items that share an id
    count as one, and a null id reads as an empty one.

    The benchmark's words are counted first.  Up to ``BLOCK_WORDS`` of them are
    sent to all tasks at a time; a longer benchmark takes several passes, and
    the table is written between them so that only one block is held in memory.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("words"))
    length = F.coalesce(F.length("words"), F.lit(0))
    blocks = 1 + (items.agg(F.sum(length)).first()[0] or 0) // (5 * BLOCK_WORDS)
    none = [F.array().cast(t) for t in ("array<string>", "array<int>", "array<int>")]
    found = docs.withColumn("passages", F.struct(F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), *(c.alias(n) for c, n in zip(none, ("items", "starts", "ends")))))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(passages([(r["id"], r["words"]) for r in part.toLocalIterator()]))
        found = found if block == 0 else written(found, "benchmark-passages")
        found = found.withColumn("passages", _matcher(shared)(text, "passages.items", "passages.starts", "passages.ends"))
    return found


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, so that tests stay unseen in training."""
    found = find_passages(load(spark, data_dir, "documents").select("doc_id", "text"), load(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "passages.n_words",
        "passages.n_hit",
        F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.col("passages.n_hit") > 0).alias("contaminated"),
    )
