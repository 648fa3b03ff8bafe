"""Prefix trie of conversations: every distinct beginning, with how many share it.

Conversations are sorted by their turns, so that those with a common beginning lie
side by side.  Between neighbours stands the length of their common prefix.  A
beginning of depth d then covers the stretch around any of its conversations in
which no such length falls below d.  Minima over stretches of 1, 2, 4, ... lengths
are kept in a sparse table; each beginning finds both ends of its stretch by binary
search in it, without regard to any other.

The sorted conversations are worked through in blocks of bounded size.  Only
beginnings of a block's first or last conversation can go on in another block.
Their parts are put together in one small task, which sorts those conversations
and searches them alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import written

#: Turns of one block, those of its last conversation not counted.  Two conversations of each block meet in one task.
BLOCK_TURNS = 500_000
_DIGEST = 16

_NODE = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_PIECE = f"{_NODE}, bytes long, edge boolean, block long, side int, level long, turns binary"


class Beginnings:
    """Distinct prefixes of sorted, distinct conversations, found by range minima.

    A conversation is the joined digests of its turns.  Arrays with one value for
    each conversation and depth, 0 included, are in order of conversation and
    depth: ``entry``, ``depth``, and ``node``, the number of the prefix.  The others have
    one value for each prefix: ``first`` and ``last`` conversation, ``at``, its place
    in the former arrays, ``end``, the prefix after its subtree, and ``parent``.
    """

    def __init__(self, conversations: list[bytes]) -> None:
        lengths = np.array([len(c) // _DIGEST + 1 for c in conversations])
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])
        turns = np.frombuffer(b"".join(bytes(_DIGEST) + c for c in conversations), dtype=np.uint64).reshape(-1, _DIGEST // 8)
        self.entry = np.repeat(np.arange(len(lengths)), lengths)
        self.depth = np.arange(len(turns)) - self.offsets[self.entry]
        before = np.maximum(self.entry - 1, 0)
        shared = (self.entry > 0) & (self.depth < lengths[before])
        shared &= (turns == turns[np.where(shared, self.offsets[before] + self.depth, 0)]).all(axis=1)
        common = np.minimum.reduceat(np.where(shared, lengths[self.entry], self.depth), self.offsets[:-1])
        self._minima = [common]
        while 2 ** len(self._minima) <= len(common):
            half, step = self._minima[-1], 2 ** (len(self._minima) - 1)
            self._minima.append(np.minimum(half[:-step], half[step:]))
        left = self._reach(self.entry, self.depth, -1)
        new = left == self.entry
        numbers = np.cumsum(new) - 1
        self.node = numbers[self.offsets[left] + self.depth]
        self.at = np.flatnonzero(new)
        self.first = self.entry[self.at]
        self.last = self._reach(self.first, self.depth[self.at], 1)
        self.end = np.searchsorted(self.at, self.offsets[self.last + 1])
        self.parent = np.where(self.depth[self.at] > 0, self.node[self.at - 1], -1)

    def _reach(self, entry: np.ndarray, depth: np.ndarray, way: int) -> np.ndarray:
        """The farthest conversation one way that shares the prefix of ``depth`` turns, for each pair."""
        entry = entry.copy()
        for power in range(len(self._minima) - 1, -1, -1):
            minima, step = self._minima[power], 2**power
            start = entry + 1 if way > 0 else entry - step + 1
            inside = (start > 0) & (start < len(minima))
            entry += way * step * (inside & (minima[np.where(inside, start, 0)] > depth))
        return entry

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum of the prefixes' values over each subtree, its top included."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.end] - sums[:-1]


def _pieces_of_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Every prefix of one block; those of its first and last conversation as parts with ``edge``."""
    trie = Beginnings(list(rows["turns"]))
    final, depth = len(rows) - 1, trie.depth[trie.at]
    edge = (trie.first == 0) | (trie.last == final)
    convs = np.concatenate([[0], np.cumsum(rows["n_convs"])])
    n_convs = convs[trie.last + 1] - convs[trie.first]
    smallest = np.full(len(edge), np.iinfo(np.int64).max)
    np.minimum.at(smallest, trie.node, rows["conv_id"].to_numpy()[trie.entry])
    sizes = np.concatenate([np.concatenate([[0], s]) for s in rows["sizes"]]).astype(np.int64)[trie.at]
    ends = depth == np.diff(trie.offsets)[trie.first] - 1
    inner_child = ~edge & (depth > 0)
    # A prefix that may go on elsewhere is named by its block, side and level; so is the parent of one that can't, if need be.
    part = np.where(edge, np.arange(len(edge)), trie.parent)
    open_part = edge[part]
    return pd.DataFrame(
        {
            "depth": depth,
            "conv_id": smallest,
            "parent_conv_id": pd.Series(smallest[part], dtype="Int64").mask(open_part),
            "n_convs": n_convs,
            "n_children": np.bincount(trie.parent[inner_child], minlength=len(edge)),
            "n_leaves": trie.below(~edge & (trie.end == np.arange(len(edge)) + 1)),
            "saved_tokens": trie.below(np.where(edge, 0, (n_convs - 1) * sizes)),
            "ends_sha256": pd.Series(rows["ends_sha256"].to_numpy()[trie.first]).where(ends, None),
            "bytes": sizes,
            "edge": edge,
            "block": pd.Series(np.full(len(edge), rows["conv_id"].iat[0]), dtype="Int64").mask(~open_part),
            "side": np.where(trie.first[part] == 0, 0, 1),
            "level": depth[part],
            "turns": pd.Series(rows["turns"].to_numpy()[trie.first]).where(edge & ends & np.isin(trie.first, (0, final)), None),
        }
    )


def _blocks(most_turns: int):
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The pieces of each block of about ``most_turns`` turns."""
        held, turns = [], 0
        for batch in batches:
            ends = np.cumsum(batch["sizes"].map(len).to_numpy() + 1)
            low = 0
            while low < len(batch):
                past = ends[low - 1] if low else 0
                high = min(np.searchsorted(ends, past + most_turns - turns) + 1, len(batch))
                held.append(batch.iloc[low:high])
                turns, low = turns + ends[high - 1] - past, high
                if turns >= most_turns:
                    yield _pieces_of_block(pd.concat(held, ignore_index=True))
                    held, turns = [], 0
        if held:
            yield _pieces_of_block(pd.concat(held, ignore_index=True))

    return pieces


def _join_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The prefixes whose parts are given, repeated for each part; ``edge`` marks one of them."""
    held = list(batches)
    if not sum(map(len, held)):
        return
    parts = pd.concat(held, ignore_index=True)
    outer = parts.loc[parts["turns"].notna(), ["turns", "block", "side"]].sort_values("turns", ignore_index=True)
    trie = Beginnings(list(outer["turns"]))
    parts = parts.drop(columns="turns").merge(outer[["block", "side"]].reset_index(names="entry"), on=["block", "side"])
    parts["node"] = trie.node[trie.offsets[parts["entry"]] + parts["level"]]
    by_node = parts.groupby("node")
    nodes = by_node[["n_convs", "n_children", "n_leaves", "saved_tokens"]].sum()
    nodes["conv_id"], nodes["ends_sha256"] = by_node["conv_id"].min(), by_node["ends_sha256"].first()
    nodes["n_children"] += np.bincount(trie.parent[1:], minlength=len(nodes))
    nodes["n_leaves"] += trie.below(nodes["n_children"].to_numpy() == 0)
    nodes["saved_tokens"] += trie.below((nodes["n_convs"] - 1).to_numpy() * by_node["bytes"].first().to_numpy())
    nodes["parent_conv_id"] = pd.Series(nodes["conv_id"].to_numpy()[trie.parent], dtype="Int64").mask(trie.parent < 0)
    names = parts[["node", "depth", "block", "side", "level"]].assign(edge=~parts["node"].duplicated(), bytes=0, turns=None)
    yield names.merge(nodes, left_on="node", right_index=True).drop(columns="node")


def _equal_conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smallest id, number and digest of the ids of equal conversations; rows come by ``whole``, then id."""
    current, first, count, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done, whole, ids = [], batch["whole"].to_numpy(), batch["conv_id"].to_numpy()
        cuts = np.flatnonzero(whole[1:] != whole[:-1]) + 1
        for low, high in zip([0, *cuts], [*cuts, len(ids)]):
            listed = ",".join(map(str, ids[low:high])).encode()
            if whole[low : low + 1] == [current]:
                digest.update(b"," + listed)
            else:
                done.append((first, count, digest.hexdigest()))
                current, first, count, digest = whole[low], ids[low], 0, hashlib.sha256(listed)
            count += high - low
        yield pd.DataFrame([d for d in done if d[1]], columns=["conv_id", "n_convs", "ends_sha256"])
    yield pd.DataFrame([(first, count, digest.hexdigest())] if count else [], columns=["conv_id", "n_convs", "ends_sha256"])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The distinct beginnings of conversations, one row for each, the empty one included.

    ``turns`` has (conv_id, position, role, text); other columns are ignored.  Turns
    are ordered by position, ties by their content.  A null role or text counts as
    empty.  A row without a position adds no turn, only its conversation; rows
    without a ``conv_id``, an integer, are left out.  Without conversations there are no rows.

    Returned for each beginning: ``depth``, its number of turns; ``n_convs``, the
    conversations that start with it; ``conv_id``, the smallest of them, and
    ``parent_conv_id``, the smallest for the beginning one turn shorter;
    ``n_children`` and ``n_leaves``, beginnings one turn longer and longest ones below it;
    ``saved_tokens``, the bytes of text that a cache of common beginnings saves
    from here on; ``ends_sha256``, a digest of the ids of the conversations
    that end here, joined by commas in ascending order.

    The digests of one conversation's turns, 16 bytes each, must fit in a task.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.when(F.col("position").isNotNull(), F.struct("position", digest.alias("digest"), F.octet_length(text).alias("size")))
    listed = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    joined = F.unhex(F.array_join("turns.digest", ""))
    convs = written(listed.select("conv_id", joined.alias("turns"), F.col("turns.size").alias("sizes")), "conversation-turns")
    equal = convs.select("conv_id", F.md5("turns").alias("whole")).repartition("whole").sortWithinPartitions("whole", "conv_id")
    distinct = convs.join(equal.mapInPandas(_equal_conversations, "conv_id long, n_convs long, ends_sha256 string"), "conv_id")
    pieces = written(distinct.repartitionByRange("turns").sortWithinPartitions("turns").mapInPandas(_blocks(BLOCK_TURNS), _PIECE), "trie-pieces")
    edges = written(pieces.where("edge").repartition(1).mapInPandas(_join_edges, _PIECE), "trie-edges")
    inner = pieces.where("not edge")
    below_edges = inner.drop("parent_conv_id").join(edges.select("block", "side", "level", F.col("conv_id").alias("parent_conv_id")), ["block", "side", "level"])
    nodes = inner.where("block is null").unionByName(below_edges).unionByName(edges.where("edge"))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
