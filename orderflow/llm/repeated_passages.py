"""Removal of passages that an earlier document holds word for word.

A window is a run of 50 words.  Its minimiser is the run of four words in it with
the smallest hash.  Consecutive windows of a document mostly share one, and
travel together as one packed string to the bucket of that minimiser.  Equal
windows have equal minimisers, so each bucket can settle its windows alone: it
reads them by document id and remembers which windows it has seen.

A common phrase can be the minimiser of windows in very many documents.  Windows
of such a minimiser travel one by one under a digest of their own words, and the
smallest document id of each digest settles them; no bucket has to hold them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.batches import text_slices
from orderflow.llm.columns import apart
from orderflow.session import load, written

WINDOW = 50
#: Packed strings that one bucket takes; windows of commoner minimisers are settled one by one.
BUCKET_ROWS = 20_000
_COUNTED = 8  # one document in so many shows which minimisers are common
_RUN = 4  # words of a minimiser
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return text.encode("utf-8", "replace").split() if text else []


def pack_windows(text: str | None, window: int = WINDOW) -> list[tuple[int, int, bytes]]:
    """(minimiser, first window, packed words) for each run of windows that share a minimiser."""
    words = words_of(text)
    if len(words) < window:
        return []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(_RUN, window)
    mixed = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * _ODD
        mixed ^= mixed >> np.uint64(31)
    within = sliding_window_view(mixed, window - size + 1)
    place = within.argmin(axis=1) + np.arange(len(within))
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    ends = np.append(starts[1:], len(place)) + window - 1
    packed = b" ".join(words)
    offsets = np.cumsum([0, *(len(w) + 1 for w in words)])
    values = mixed[place[starts]].view(np.int64)
    return [(int(v), int(s), packed[offsets[s] : offsets[e] - 1]) for v, s, e in zip(values, starts, ends)]


def window_digests(packed: bytes, window: int) -> list[bytes]:
    """A 128-bit digest of each window of packed words."""
    gaps = np.flatnonzero(np.frombuffer(packed, dtype=np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(packed)]
    return [xxhash.xxh3_128_digest(packed[a:b]) for a, b in zip(starts, ends[window - 1 :])]


def _rows_of(window: int, columns: list[str], rows_from: Callable[[int, int, bytes], Iterable[tuple]]):
    """Rows (key, text_key, ...) that ``rows_from`` makes of each minimiser, first window and packed words."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                rows = batch.iloc[part]
                made = [(k, h, *row) for k, h, t in zip(rows["key"], rows["text_key"], rows["text"]) for found in pack_windows(t, window) for row in rows_from(*found)]
                yield pd.DataFrame(made, columns=["key", "text_key", *columns])

    return pack


def _minimisers(window: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_slices(batch["text"]):
                yield pd.DataFrame({"minimiser": [v for t in batch["text"].iloc[part] for v, _, _ in pack_windows(t, window)]}, dtype="int64")

    return find


def _repeats(window: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Windows of a smaller key seen before; rows come by minimiser, then key."""
        current, seen = None, {}
        for batch in batches:
            minimisers, keys = batch["minimiser"].to_numpy(), batch["key"].to_numpy()
            same = minimisers[1:] == minimisers[:-1]
            # Minimisers of one document have no repeats; those at the ends may go on in other batches.
            groups = np.concatenate([[0], np.cumsum(~same)])
            several = np.bincount(groups[1:], weights=same & (keys[1:] != keys[:-1]), minlength=groups[-1] + 1) > 0
            several[[0, -1]] = True
            found = []
            for i in np.flatnonzero(several[groups]):
                if minimisers[i] != current:
                    current, seen = minimisers[i], {}
                key = keys[i]
                repeated = [seen.setdefault(digest, key) < key for digest in window_digests(batch["packed"].iat[i], window)]
                if any(repeated):
                    edges = np.flatnonzero(np.diff([False, *repeated, False])) + batch["first"].iat[i]
                    found += [(key, batch["text_key"].iat[i], a, b) for a, b in zip(edges[::2], edges[1::2])]
            yield pd.DataFrame(found, columns=["key", "text_key", "first", "past"])

    return find


def _repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """(key, text_key, first, past): runs of windows that a smaller key holds as well.

    Common minimisers are estimated from a part of the documents.  The estimate
    only decides which way a window travels: both ways settle all of them alike.
    """
    counted = texts.where(F.pmod(F.xxhash64("key"), F.lit(_COUNTED)) == 0).select("text").mapInPandas(_minimisers(window), "minimiser long").groupBy("minimiser").count()
    common = texts.sparkSession.sparkContext.broadcast({r["minimiser"] for r in counted.where(F.col("count") * _COUNTED > BUCKET_ROWS).collect()})

    def rare(minimiser: int, first: int, packed: bytes) -> Iterable[tuple]:
        return () if minimiser in common.value else ((first, minimiser, packed),)

    def single(minimiser: int, first: int, packed: bytes) -> Iterable[tuple]:
        return enumerate(window_digests(packed, window), first) if minimiser in common.value else ()

    packed = texts.mapInPandas(_rows_of(window, ["first", "minimiser", "packed"], rare), "key long, text_key long, first long, minimiser long, packed binary")
    buckets = packed.repartition("minimiser").sortWithinPartitions("minimiser", "key")
    runs = buckets.mapInPandas(_repeats(window), "key long, text_key long, first long, past long")
    if not common.value:
        return runs
    windows = written(texts.mapInPandas(_rows_of(window, ["first", "digest"], single), "key long, text_key long, first long, digest binary"), "common-windows")
    earliest = windows.groupBy("digest").agg(F.min("key").alias("earliest"), F.max("key").alias("latest")).where("earliest < latest")
    again = windows.join(earliest, "digest").where("earliest < key")
    return runs.unionByName(again.select("key", "text_key", "first", (F.col("first") + 1).alias("past")))


def _remover(window: int) -> Column:
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def remove(texts: pd.Series, firsts: pd.Series, pasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, past in zip(texts, firsts, pasts):
            words = words_of(text)
            gone = np.zeros(len(words), dtype=bool)
            for a, b in zip(first if first is not None else (), past if past is not None else ()):
                gone[a : b + window - 1] = True
            kept = b" ".join([w for w, g in zip(words, gone) if not g] if gone.any() else words)
            rows.append((len(words), int(gone.sum()), kept.decode("utf-8")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return remove


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``unique_text``: (n_words, n_removed, kept).

    ``key`` is an integer.  Each word goes that lies in a window whose words also start in a row with a
    smaller key.  Windows are judged on the texts as given, so that the result
    doesn't depend on the order of removal.  ``kept`` joins the other words by
    single spaces.  Null texts and texts shorter than a window lose nothing.
    Rows that share a key don't repeat each other; rows without a key take no
    part and stay whole.
    """
    docs, restored = apart(docs, key, text)
    hashed = docs.withColumn("_text_key", F.xxhash64(text))
    taking_part = hashed.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col("_text_key").alias("text_key"), F.col(text).alias("text"))
    spark, cleanup = docs.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")  # the packed words take several times the room of the texts, and go before these are shuffled
    try:
        runs = written(_repeated_windows(taking_part, window), "repeated-windows")
    finally:
        spark.conf.set(cleanup, before)
    by_row = runs.groupBy("key", "text_key").agg(F.collect_list("first").alias("_first"), F.collect_list("past").alias("_past"))
    renamed = by_row.select(F.col("key").alias("_key"), F.col("text_key").alias("_of_text"), "_first", "_past")
    joined = hashed.join(renamed, (F.col(key) == F.col("_key")) & (F.col("_text_key") == F.col("_of_text")), "left")
    return restored(joined.withColumn("unique_text", _remover(window)(text, "_first", "_past")).drop("_text_key", "_key", "_of_text", "_first", "_past"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one already holds, and what is left without it."""
    unique = remove_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
    return unique.select("doc_id", "unique_text.n_words", "unique_text.n_removed", F.sha2("unique_text.kept", 256).alias("kept_sha256"))
