"""Extracts whose columns changed over time, brought into one declared layout."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class LayoutDifference:
    """Columns of the layout that an extract lacks, and columns that it has in excess."""

    missing: list[str]
    extra: list[str]


def in_layout(df: DataFrame, layout: StructType) -> tuple[DataFrame, LayoutDifference]:
    """``df`` with exactly the columns and types of ``layout``, matched by name in any case.

    A missing column is null.  Two columns whose names differ only by case raise
    ``ValueError``, as it isn't known which one is meant; a value that doesn't fit its
    declared type fails the job instead of getting lost.
    """
    by_name: dict[str, str] = {}
    for column in df.columns:
        if column.lower() in by_name:
            raise ValueError(f"columns {by_name[column.lower()]!r} and {column!r} have the same name")
        by_name[column.lower()] = column
    declared = {field.name.lower() for field in layout}
    values = [F.col(f"`{by_name[f.name.lower()]}`") if f.name.lower() in by_name else F.lit(None) for f in layout]
    difference = LayoutDifference([f.name for f in layout if f.name.lower() not in by_name], [c for c in df.columns if c.lower() not in declared])
    return df.select(*[v.cast(f.dataType).alias(f.name) for v, f in zip(values, layout)]), difference


def merge_extracts(extracts: dict[int, DataFrame], layout: StructType) -> tuple[DataFrame, dict[int, LayoutDifference]]:
    """All rows of the numbered extracts in one layout, with their number as ``extract``, and how each extract differs from it."""
    merged = {number: in_layout(df, layout) for number, df in extracts.items()}
    rows = reduce(DataFrame.unionByName, [df.withColumn("extract", F.lit(number)) for number, (df, _) in merged.items()])
    return rows, {number: difference for number, (_, difference) in merged.items()}
