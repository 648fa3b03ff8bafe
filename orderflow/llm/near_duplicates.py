"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets count as one set.  Sets meet in tiles: each
set has 24 keys, each made of three minimum hashes, and a tile holds the sets that
share a key, sorted by size.  Two sets of similarity 0.85 share no key once in
10^10 cases; more similar ones, far less often still.  Within a tile only
sets of compatible size are compared.  A bitmap of each set bounds their overlap
from above, and pairs that could reach the threshold are settled by intersecting
the sorted shingle arrays themselves.

Groups of many copies stay cheap: once two sets are linked through others they
aren't compared again, and a tile of more than ``TILE_ROWS`` sets is split into
blocks that meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.columns import apart
from orderflow.llm.components import connected_components
from orderflow.session import load, written

KEYS, HASHES_PER_KEY = 24, 3
BITS = 2048
TILE_ROWS = 20_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MULTIPLIERS = np.random.default_rng(17).integers(1, 2**63, KEYS * HASHES_PER_KEY, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words_each`` words; a shorter text is one run."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split() if text else []
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    runs = max(1, len(words) - words_each + 1)
    total = np.zeros(runs, dtype=np.uint64)
    for k in range(min(words_each, len(words))):
        total = _mix(total + hashes[k : k + runs] + np.uint64(k + 1))
    return np.unique(total)


def _signature(text: str | None, words_each: int) -> tuple:
    """Size, digest, keys and bitmap of a text's shingle set."""
    shingles = shingle_set(text, words_each)
    if not len(shingles):
        return 0, None, [], None
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[start : start + 2048, None] * _MULTIPLIERS).min(axis=0), out=least)
    keys = np.zeros(KEYS, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64)
    for part in least.reshape(KEYS, HASHES_PER_KEY).T:
        keys = _mix(keys + part)
    bits = np.zeros(BITS, dtype=bool)
    bits[(shingles % np.uint64(BITS)).astype(np.int64)] = True
    return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), keys.view(np.int64), np.packbits(bits).tobytes()


def _signatures(words_each: int, text: str) -> Column:
    @F.pandas_udf("n_shingles long, node binary, keys array<long>, bitmap binary")
    def sign(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_signature(t, words_each) for t in texts], columns=["n_shingles", "node", "keys", "bitmap"])

    return sign(text)


def _shingles(words_each: int, text: str) -> Column:
    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([np.sort(shingle_set(t, words_each).view(np.int64)) for t in texts])

    return shingles(text)


def _similar(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each of several sorted sets reaches the similarity with ``own``."""
    sizes = np.array([len(o) for o in others])
    joined = np.concatenate(others)
    hits = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
    common = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (len(own) + sizes - common)


def tile_pairs(sizes: np.ndarray, bitmaps: np.ndarray, groups: np.ndarray, percent: int, shingles: Sequence[np.ndarray] | None = None) -> Iterator[tuple[int, int]]:
    """Pairs of a tile, sorted by size, that join its groups.

    Without ``shingles`` these are pairs whose bitmaps allow the similarity; with
    them, only pairs that have it.  Pairs of one group are known to be connected and
    left out, and each pair found joins its groups: there are fewer pairs than sets.
    """
    groups = groups.copy()
    for i in range(len(sizes) - 1):
        last = np.searchsorted(sizes, sizes[i] * 100 // percent, "right")
        others = i + 1 + np.flatnonzero(groups[i + 1 : last] != groups[i])
        if not len(others):
            continue
        lacking = np.bitwise_count(bitmaps[i] & ~bitmaps[others]).sum(axis=1, dtype=np.int64)
        extra = np.bitwise_count(bitmaps[others] & ~bitmaps[i]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(sizes[i] - lacking, sizes[others] - extra)
        others = others[100 * overlap >= percent * (sizes[i] + sizes[others] - overlap)]
        while len(others):
            some, others = others[:64], others[64:]
            if shingles is not None:
                some = some[_similar(shingles[i], [shingles[j] for j in some], percent)]
            for j in some:
                if groups[j] != groups[i]:
                    groups[groups == groups[j]] = groups[i]
                    yield i, int(j)
            others = others[groups[others] != groups[i]]


def _pairs_in_tiles(percent: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in _with_end(batches):
            rows = batch if rest is None else rest if batch is None else pd.concat([rest, batch], ignore_index=True)
            tiles = rows["tile"].to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1]]))
            ends = [*cuts[1:], len(rows)]
            if batch is not None:  # the last tile may go on in the next batch
                rest, cuts, ends = rows.iloc[cuts[-1] :].reset_index(drop=True), cuts[:-1], ends[:-1]
            sizes, nodes = rows["n_shingles"].to_numpy(), rows["node"].to_numpy()
            groups, maps = rows["group"].to_numpy(), rows["bitmap"].to_numpy()
            shingles = rows["shingles"].to_numpy() if "shingles" in rows else None
            found = []
            for low, high in zip(cuts, ends):
                if high - low > 1:
                    bitmaps = np.frombuffer(b"".join(maps[low:high]), dtype=np.uint64).reshape(high - low, -1)
                    numbered = np.unique(groups[low:high], return_inverse=True)[1]
                    pairs = tile_pairs(sizes[low:high], bitmaps, numbered, percent, None if shingles is None else shingles[low:high])
                    found += [(tiles[low], min(p), max(p)) for p in ((nodes[low + i], nodes[low + j]) for i, j in pairs)]
            yield pd.DataFrame(found, columns=["tile", "a", "b"])

    return find


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    """The batches that have rows, then None if there was any."""
    seen = False
    for batch in batches:
        if len(batch):
            seen = True
            yield batch
    if seen:
        yield None


def _joining_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """(tile, a, b) for the pairs that join the groups of each tile."""
    sorted_rows = rows.repartition("tile").sortWithinPartitions("tile", "n_shingles", "node")
    return written(sorted_rows.mapInPandas(_pairs_in_tiles(percent), "tile long, a binary, b binary"), "near-duplicate-pairs")


def link_sets(docs: DataFrame, key: str, text: str, words_each: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) for each row of ``docs``.

    Two rows link when their sets of ``words_each``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths.  ``component_id`` is the
    smallest key reachable by links, the row's own included.  A text of fewer
    words is one shingle; a null text or one without words has none and links
    with nothing.  A row without a key can join components but never names one.
    """
    signed = written(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_key"), _signatures(words_each, text).alias("s")).select("key", "text_key", "s.*"), "shingle-signatures")
    # One row stands for each set; a missing key must not lose it.
    first = signed.where("node is not null").groupBy("node").agg(F.min("key").alias("first_key"), F.min(F.struct("text_key", "key")).alias("stands"))
    sets = signed.where("node is not null").select("node", "n_shingles", "keys", "bitmap").dropDuplicates(["node"])
    keyed = sets.select("node", F.explode("keys").alias("shared_key"))
    met = keyed.groupBy("shared_key").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / TILE_ROWS)
    own = F.pmod(F.xxhash64("node"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    tiles = keyed.join(met, "shared_key").select("node", "shared_key", own.alias("own"), other.alias("other"))
    tiles = written(tiles.select("node", F.xxhash64("shared_key", F.least("own", "other"), F.greatest("own", "other")).alias("tile")), "shingle-tiles")

    def arrays(nodes: DataFrame) -> DataFrame:
        """(node, shingles): the sorted shingles of distinct sets."""
        wanted = nodes.join(first.select("node", "stands"), "node")
        texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
        found = texts.join(wanted, (F.xxhash64("_text") == F.col("stands.text_key")) & F.col("_key").eqNullSafe(F.col("stands.key")))
        return written(found.select("node", _shingles(words_each, "_text").alias("shingles")).dropDuplicates(["node"]), "shingle-arrays")

    rows = tiles.join(sets.select("node", "n_shingles", "bitmap"), "node")
    possible = _joining_pairs(rows.withColumn("group", F.col("node")), percent)
    pairs = possible.select("a", "b").distinct()
    known = arrays(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    left, right = (known.select(F.col("node").alias(n), F.col("shingles").alias(f"in_{n}")) for n in ("a", "b"))
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("in_a", "in_b")))
    linked = 100 * F.col("common") >= percent * (F.size("in_a") + F.size("in_b") - F.col("common"))
    settled = written(both.select("a", "b", linked.alias("linked")), "near-duplicate-links")
    roots = connected_components(settled.where("linked"))
    failed = settled.where("not linked")
    if failed.limit(1).count():
        # A pair that isn't similar after all may have hidden links in its tile: test the tile's other pairs there.
        grouped = rows.join(possible.join(failed, ["a", "b"]).select("tile").distinct(), "tile").join(roots, "node", "left").withColumn("group", F.coalesce("root", "node"))
        contents = grouped.groupBy("tile").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.bit_xor(F.xxhash64("node")).alias("nodes"), F.count("*").alias("rows"))
        open_tiles = contents.where("low < high").groupBy("nodes", "rows").agg(F.min("tile").alias("tile"))
        again = written(grouped.join(open_tiles.select("tile"), "tile").select("tile", "node", "n_shingles", "bitmap", "group"), "open-tiles")
        more = _joining_pairs(again.join(arrays(again.select("node").distinct()), "node"), percent)
        tied = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
        roots = connected_components(tied.unionByName(more.select("a", "b")))
    grouped = first.join(roots, "node", "left").select("node", "first_key", F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_key").alias("component_id"))
    named = grouped.join(smallest, "root").select("node", "component_id")
    return signed.join(named, "node", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical documents each document belongs to, to keep one of each."""
    return link_sets(load(spark, data_dir, "documents"), "doc_id", "text", words_each=4, percent=85)


def keep_one_of_each(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` without all but one row of each group of near-duplicates, by five-word shingles at 0.8.

    The row with the smallest key stays.  Rows without words link with nothing
    and stay.  Rows that share a key but not a text are told apart; of rows that
    share both, one stays.
    """
    docs, restored = apart(docs, key, text)
    rows = docs.withColumn("_row", F.struct(F.col(key), F.xxhash64(text)))
    dropped = link_sets(rows, "_row", text).where("component_id < _row").select("_row").distinct()
    return restored(rows.join(dropped, "_row", "anti").dropDuplicates(["_row"]).drop("_row"))
