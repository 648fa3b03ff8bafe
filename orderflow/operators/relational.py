"""Join and set helpers that are more than one Spark call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    """Join condition where nulls match nulls (``<=>``) for each column pair."""
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def where_match_count(df: DataFrame, other: DataFrame, pairs: list[tuple[str, str]], n: int) -> DataFrame:
    """Rows of ``df`` whose key occurs exactly ``n`` times in ``other`` (n >= 1).

    The correlated COUNT becomes one aggregate of ``other`` and an equi-join,
    so both sides shuffle once by key and the counts are pre-aggregated.
    """
    if n < 1:
        raise ValueError("use a left anti join for keys without a match")
    other_keys = [rc for _, rc in pairs]
    counts = other.groupBy(*other_keys).count().where(F.col("count") == n).drop("count")
    cond = [df[lc] == counts[rc] for lc, rc in pairs]
    return df.join(counts, on=cond, how="left_semi")


def full_compare(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on shared key names; the key comes out coalesced."""
    return left.join(right, on=keys, how="full")


def bridge_join(left: DataFrame, bridge: DataFrame, right: DataFrame, left_on: tuple[str, str], right_on: tuple[str, str]) -> DataFrame:
    """Many-to-many lookup through a bridge table of key pairs."""
    distinct_bridge = bridge.select(left_on[1], right_on[0]).distinct()
    step = left.join(distinct_bridge, left[left_on[0]] == distinct_bridge[left_on[1]])
    return step.join(right, step[right_on[0]] == right[right_on[1]])


def columns_matching(df: DataFrame, text: str, keep: bool = True) -> DataFrame:
    """Keep (or drop) the columns whose name contains ``text``."""
    chosen = [c for c in df.columns if (text in c) == keep]
    return df.select(*chosen)


def conform(df: DataFrame, schema) -> DataFrame:
    """Typed view of a table: columns reordered and cast to ``schema`` by name."""
    return df.to(schema)


def not_null_violations(df: DataFrame, schema) -> DataFrame:
    """Rows holding a null in a field that ``schema`` declares non-nullable.

    File readers make every column nullable, so declared constraints are
    checked here instead.
    """
    cond = None
    for f in schema.fields:
        if not f.nullable:
            c = F.col(f.name).isNull()
            cond = c if cond is None else cond | c
    return df.where(cond) if cond is not None else df.limit(0)


def mark_matches(df: DataFrame, other: DataFrame, keys: dict[str, str], name: str) -> DataFrame:
    """``df`` with the flag ``name``: whether ``other`` has a row with equal keys.

    ``keys`` maps columns of ``df`` to those of ``other``, whose repeats don't multiply
    rows.  Text is compared exactly, and a null matches nothing.
    """
    found = other.select(*[F.col(theirs).alias(f"_key_{k}") for k, theirs in enumerate(keys.values())]).distinct().withColumn(name, F.lit(True))
    equal = [F.col(own) == F.col(f"_key_{k}") for k, own in enumerate(keys)]
    return df.join(found, equal, "left").select(*df.columns, F.coalesce(name, F.lit(False)).alias(name))
