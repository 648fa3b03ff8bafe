"""Window-style numbering and ranking that scales past one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _range_pieces(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, written once, with its position.

    ``_mid`` is the row's position in sort order (partition in the high bits,
    index within it in the low bits) and ``_part`` its partition.  Writing the
    sorted rows makes every later read see the same partitions even when tasks
    are retried.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()), spark)
    return tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))


def global_row_numbers(df: DataFrame, order_by: list[Column], name: str = "row_no", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order_by`` order without a single-task window.

    The table is range-partitioned on the sort keys and sorted inside each
    partition; ``monotonically_increasing_id`` then carries (partition, index)
    in sort order.  The sorted result is written to shared storage so that the
    per-partition counts and the numbering see the same rows even if tasks are
    retried.  Offsets come from a table with one row per partition, whose size
    is bounded by the partition count and which is broadcast.
    """
    tagged = _range_pieces(df, order_by, partitions).withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    counts = tagged.groupBy("_part").count()
    offsets = counts.select(
        "_part",
        (F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    numbered = tagged.join(F.broadcast(offsets), on="_part")
    return numbered.withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("bigint")).drop("_mid", "_part", "_idx", "_off")


def window_ranks(df: DataFrame, group_cols: list[str], value: str, descending: bool = True) -> DataFrame:
    """The four ranks by one window per group (each group sorted in one task)."""
    v = F.desc_nulls_last(value) if descending else F.asc_nulls_first(value)
    w = Window.partitionBy(*group_cols).orderBy(v)
    return df.select(
        *df.columns,
        F.rank().over(w).alias("rnk"),
        F.dense_rank().over(w).alias("dense_rnk"),
        F.row_number().over(w).alias("rn"),
        F.percent_rank().over(w).alias("percent_rnk"),
    )


def spread_ranks(
    df: DataFrame, group_cols: list[str], value: str, descending: bool = True, partitions: int | None = None
) -> DataFrame:
    """The four ranks without sending a whole group to one task.

    Rows are range-partitioned on (group, value), so a hot group spreads over
    many partitions while equal (group, value) keys never straddle two.  Each
    partition's piece of a group is ranked locally (a window over one piece,
    bounded by the partition size); a table with one row per piece then gives
    every piece the rows and distinct values of its group that sorted into
    earlier partitions, which turn local ranks into group ranks.  Nulls sort
    last when descending and first when ascending, as a window would.
    """
    v = F.desc_nulls_last(value) if descending else F.asc_nulls_first(value)
    tagged = _range_pieces(df, [F.asc_nulls_first(g) for g in group_cols] + [v], partitions)

    piece = Window.partitionBy("_part", *group_cols).orderBy(v)
    local = tagged.select(
        "*",
        F.rank().over(piece).alias("_lr"),
        F.dense_rank().over(piece).alias("_ld"),
        F.row_number().over(Window.partitionBy("_part", *group_cols).orderBy(v, "_mid")).alias("_ln"),
    )
    pieces = tagged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.countDistinct(F.struct(value)).alias("_dcnt")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = pieces.select(
        F.col("_part").alias("_p2"),
        *[F.col(g).alias("_g_" + g) for g in group_cols],
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_dcnt").over(before), F.lit(0)).alias("_doff"),
        F.sum("_cnt").over(whole).alias("_n"),
    )
    cond = [local["_part"] == offsets["_p2"]] + [local[g].eqNullSafe(offsets["_g_" + g]) for g in group_cols]
    joined = local.join(offsets, cond)
    rnk = (F.col("_off") + F.col("_lr")).cast("int")
    out = joined.select(
        *df.columns,
        rnk.alias("rnk"),
        (F.col("_doff") + F.col("_ld")).cast("int").alias("dense_rnk"),
        (F.col("_off") + F.col("_ln")).cast("int").alias("rn"),
        F.when(F.col("_n") > 1, (rnk - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0)).alias("percent_rnk"),
    )
    return out


def running_max_before(
    df: DataFrame, group_cols: list[str], order_col: str, value: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all earlier rows of the group (by ``order_col``).

    Groups such as the partitions of a topic are few and large, so the
    running maximum is never one window per group.  Rows are range-partitioned
    on (group, order); each partition's piece of a group takes a running
    maximum locally, and a table with one row per piece carries the maximum
    of all earlier pieces of the group, which is combined with the local one.
    Rows with equal (group, order) keys never straddle two partitions.
    """
    tagged = _range_pieces(df, [F.asc_nulls_first(g) for g in group_cols] + [F.asc_nulls_first(order_col)], partitions)
    local = Window.partitionBy("_part", *group_cols).orderBy(order_col, "_mid").rowsBetween(Window.unboundedPreceding, -1)
    with_local = tagged.withColumn("_local", F.max(value).over(local))
    pieces = tagged.groupBy("_part", *group_cols).agg(F.max(value).alias("_piece"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col("_part").alias("_p2"), *[F.col(g).alias("_g_" + g) for g in group_cols], F.max("_piece").over(earlier).alias("_before")
    )
    cond = [with_local["_part"] == offsets["_p2"]] + [with_local[g].eqNullSafe(offsets["_g_" + g]) for g in group_cols]
    joined = with_local.join(offsets, cond)
    return joined.select(*df.columns, F.greatest("_local", "_before").alias(name))
