"""Helpers that compare a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "demand_lines", "demand_orders", "demand_actuals", "demand_headers", "plan_parts", "reference_parts",
    "code_values", "salesitem_versions", "product_hierarchy", "item_aliases", "linking_rules", "sale_messages",
    "plan_bom", "orders", "customer", "part", "supplier", "lineitem", "documents",
]


def duckdb_rows(data_dir: str, sql: str, extra: dict | None = None) -> list[tuple]:
    """Run ``sql`` with every table of ``data_dir`` as a view, plus ``extra`` pandas frames."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, data_dir: str, sql: str, columns: list[str] | None = None, extra: dict | None = None) -> None:
    """The two results hold the same rows as a multiset (order ignored)."""
    if columns:
        spark_df = spark_df.select(*columns)
    got = Counter(spark_rows(spark_df))
    want = Counter(tuple(norm(x) for x in r) for r in duckdb_rows(data_dir, sql, extra))
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"spark rows {sum(got.values())}, sql rows {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
