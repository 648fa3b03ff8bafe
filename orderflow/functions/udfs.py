"""User-defined functions and a mergeable user aggregate.

Built-in column functions stay the fast path.  These helpers exist for
logic that has no built-in form: they use Arrow-batched pandas functions,
never row-at-a-time Python.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import DataType, StructField, StructType


def vectorized(fn: Callable[..., pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a function of pandas Series (one per argument column) as a column function.

    Null inputs reach ``fn`` as NaN or None; the function must handle them.
    """
    return pandas_udf(fn, returnType=return_type)


def register(spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """Make a vectorised function callable from SQL under ``name``."""
    udf = vectorized(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def discount_series(amount: pd.Series) -> pd.Series:
    """Discount of each amount: 10% below 2000, otherwise 20%; null stays null."""
    rate = amount.where(amount.isna(), 0.20).mask(amount < 2000, 0.10)
    return amount * rate


def amount_with_tax_series(amount: pd.Series, tax: pd.Series) -> pd.Series:
    """Amount plus tax, element by element (nulls stay null)."""
    return amount + tax


def custom_aggregate(
    df: DataFrame,
    keys: list[str],
    partial: Callable[[pd.DataFrame], pd.DataFrame],
    partial_fields: list[StructField],
    merge: dict[str, Callable[[Column], Column]],
) -> DataFrame:
    """Two-phase user aggregate.

    ``partial`` turns one Arrow batch (a pandas frame with ``keys`` and the
    input columns) into one row per key of partial states named by
    ``partial_fields``.  It runs inside each task through ``mapInPandas``, so the
    shuffle carries partial states, not input rows.  ``merge`` then combines
    the states per key with built-in aggregates (for example ``F.sum``).  A hot
    key costs one partial row per batch, never a whole group in one task.
    """
    key_fields = [df.schema[k] for k in keys]
    schema = StructType(key_fields + partial_fields)

    def run(batches):
        for batch in batches:
            out = partial(batch)
            if len(out):
                for f in key_fields:
                    out[f.name] = _restore_key_type(out[f.name], f.dataType)
                yield out[[f.name for f in schema.fields]]

    partials = df.mapInPandas(run, schema)
    return partials.groupBy(*keys).agg(*[fn(F.col(c)).alias(c) for c, fn in merge.items()])


def _restore_key_type(values: pd.Series, data_type: DataType) -> pd.Series:
    """Group keys as pandas returns them (NaN for null, floats for integers with nulls) back to the key's type."""
    from pyspark.sql.types import FractionalType, IntegralType

    if isinstance(data_type, IntegralType):
        return values.astype("Int64")
    if isinstance(data_type, FractionalType):
        return values
    return values.astype(object).where(values.notna(), None)


def count_all_rows(df: DataFrame, keys: list[str], name: str = "rows") -> DataFrame:
    """Rows per group, nulls included, as a user aggregate (partial counts, merged by sum)."""
    from pyspark.sql.types import LongType

    def partial(batch: pd.DataFrame) -> pd.DataFrame:
        counts = batch.groupby(keys, dropna=False, sort=False).size()
        return counts.rename(name).reset_index()

    return custom_aggregate(
        df.select(*keys),
        keys,
        partial,
        [StructField(name, LongType(), False)],
        {name: F.sum},
    )
