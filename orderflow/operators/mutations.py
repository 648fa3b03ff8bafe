"""Keyed table changes expressed as joins: upsert, column upsert and delete.

Plain file tables have no in-place MERGE, so each operator returns the next
version of the table; callers write it to a new location and never overwrite
the folder they are reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import materialize


def latest_by_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (null is oldest).

    Expressed as ``max(struct(order_col, ...))`` so Spark pre-aggregates on the
    map side: a key with millions of versions never lands in one task as a
    list.  Ties on ``order_col`` resolve by the remaining columns, so the choice
    is deterministic.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(*[F.col(c) for c in [order_col] + others]).alias("_best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col("_best." + c).alias(c) for c in [order_col] + others]).select(*df.columns)


def upsert(target: DataFrame, changes: DataFrame, keys: list[str], order_col: str | None = None) -> DataFrame:
    """Replace target rows by key and insert new keys.

    ``changes`` is first reduced to one row per key (the latest by
    ``order_col`` when given).  Untouched target rows keep their repeats.
    Keys match null-safely, so a key holding a null is replaced like any
    other and applying the same changes twice gives the same table.
    """
    if order_col is not None:
        changes = latest_by_key(changes, keys, order_col)
    changed = changes.select(*keys).distinct().alias("_c")
    cond = [F.col("_t." + k).eqNullSafe(F.col("_c." + k)) for k in keys]
    kept = target.alias("_t").join(changed, cond, "left_anti").select(*[F.col("_t." + c).alias(c) for c in target.columns])
    return kept.unionByName(changes.select(*target.columns))


def upsert_columns(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Overwrite only the columns ``changes`` supplies, even with nulls.

    A presence marker tells a matched null apart from a missing change, so a
    change to null really writes null.  Keys missing from the target are added
    with nulls in every column the change does not carry.
    """
    cols = [c for c in changes.columns if c not in keys]
    ch = changes.select(*keys, *[F.col(c).alias("_new_" + c) for c in cols]).withColumn("_present", F.lit(True))
    tgt = target.withColumn("_in_target", F.lit(True))
    joined = tgt.join(ch, on=keys, how="full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in cols:
            out.append(F.when(F.col("_present"), F.col("_new_" + c)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_by_key(target: DataFrame, doomed: DataFrame, on: list[str] | Column) -> DataFrame:
    """Remove target rows whose key is listed in ``doomed`` (a left anti join).

    ``on`` is a list of shared key names (the doomed keys are made distinct
    first) or a join condition between the two tables.
    """
    if isinstance(on, list):
        return target.join(doomed.select(*on).distinct(), on=on, how="left_anti")
    return target.join(doomed, on=on, how="left_anti")


def split_duplicates(df: DataFrame, keys: list[str], order_col: str) -> tuple[DataFrame, DataFrame]:
    """What a dedupe keeps and what it drops.

    Kept: the latest row per key (see :func:`latest_by_key`).  Dropped: each distinct row equal to no
    kept row (null equals null), so exact copies of a kept row are not reported.

    The latest time of each key follows from these columns alone.  Whole rows are shuffled once, by
    key and time, so the versions of one key are spread over many tasks.  The marked rows are written
    to shared storage, and both results are read from there.
    """
    at, others = [*keys, order_col], [c for c in df.columns if c not in keys and c != order_col]
    # structs are equal when their fields are, also where these are null
    latest = latest_by_key(df.select(*at), keys, order_col).select(F.struct(*at).alias("_at"), F.lit(True).alias("_latest"))
    rows = df.select(F.struct(*at).alias("_at"), F.struct(*others).alias("_rest"))
    # copies follow each other, and of rows with one time the greatest comes first
    before = F.lag("_rest").over(Window.partitionBy("_at").orderBy(F.desc("_rest")))
    distinct = rows.withColumn("_before", before).where(~F.col("_rest").eqNullSafe(F.col("_before")))
    marked = materialize(distinct.join(latest, "_at", "left").select("_at.*", "_rest.*", (F.col("_latest").isNotNull() & F.col("_before").isNull()).alias("_kept")))
    return marked.where("_kept").select(*df.columns), marked.where("not _kept").select(*df.columns)
