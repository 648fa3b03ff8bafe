"""Aggregations that need more than one built-in call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """sum, non-null count, min, max and mean of ``value`` per group."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.sum(v).alias("total"),
        F.count(v).alias("n"),
        F.min(v).alias("min_qty"),
        F.max(v).alias("max_qty"),
        F.avg(v).alias("avg_qty"),
    )


def group_argmin(df: DataFrame, keys: list[str], value: str, pick: str) -> DataFrame:
    """Per group, the minimum of ``value`` and the smallest ``pick`` at that minimum.

    ``min(struct(value, pick))`` is an ordinary mergeable aggregate, so it is
    pre-aggregated per task and safe on hot groups.
    """
    best = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.min(F.struct(value, pick)).alias("_m"))
    return best.select(*keys, F.col("_m." + value).alias(value), F.col("_m." + pick).alias(pick))


def sorted_set(c: str | Column) -> Column:
    """Distinct non-null values of a group, sorted ascending (empty list when none)."""
    return F.sort_array(F.collect_set(c))


def words(text: str | Column, sep: str = " ") -> Column:
    """Split on every occurrence of a literal separator, keeping empty words."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(text if isinstance(text, Column) else F.col(text), pattern, -1)


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """Occurrences of each lower-cased word; null text gives no words.

    Lower-casing never creates or removes a space, so each text is lower-cased
    once before splitting.  Counts are combined per task before the shuffle,
    so frequent words cost one partial row per task.
    """
    exploded = df.select(F.explode(words(F.lower(F.col(text_col)))).alias("word"))
    return exploded.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def nth_highest_rows(df: DataFrame, keys: list[str], value: str, n: int = 2) -> DataFrame:
    """Rows of each group holding the n-th highest distinct ``value``.

    Instead of ranking inside one window partition per group (one task per
    group, fatal for a hot group), the k-th highest is found by repeated
    grouped ``max`` below the previous level, each step a pre-aggregated
    group-by and a join on the small per-group table.  Null keys form a group.
    """
    rows = df.where(F.col(value).isNotNull())
    level = rows.groupBy(*keys).agg(F.max(value).alias("_lvl"))
    for _ in range(n - 1):
        below = rows.alias("r").join(
            level.alias("l"),
            on=[F.col("r." + k).eqNullSafe(F.col("l." + k)) for k in keys],
        ).where(F.col("r." + value) < F.col("l._lvl"))
        level = below.groupBy(*[F.col("r." + k).alias(k) for k in keys]).agg(F.max("r." + value).alias("_lvl"))
    hit = rows.alias("r").join(
        level.alias("l"),
        on=[F.col("r." + k).eqNullSafe(F.col("l." + k)) for k in keys] + [F.col("r." + value) == F.col("l._lvl")],
        how="left_semi",
    )
    return hit


def percentiles_by_count(df: DataFrame, group_cols: list[str], value: str, shares: dict[str, tuple[int, int]], *sums: Column) -> DataFrame:
    """Exact percentiles per group, for values that take few different ones.

    ``shares`` maps a name to a fraction (numerator, denominator): the smallest value
    that at least this share of the group doesn't exceed.  ``sums`` are aggregates
    over the counts, with columns ``value`` and ``n``.  Rows are counted by value
    in each task, so that no task sees a whole group; null values must be left out before.
    """
    counted = df.groupBy(*group_cols, value).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*group_cols)
    reached = counted.withColumn("_reached", F.sum("n").over(group.orderBy(value))).withColumn("_all", F.sum("n").over(group))
    found = [F.min(F.when(F.col("_reached") * below >= F.col("_all") * share, F.col(value))).alias(name) for name, (share, below) in shares.items()]
    return reached.groupBy(*group_cols).agg(*sums, *found)
