"""Nested order documents from JSON files, as flat rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.files import read_json

ORDER_DOCUMENT = (
    "id string, type string, type_controlset string, customer struct<customer_id: string, customer_site: string>, "
    "lines array<struct<line: string, part_name: string, quantity: double, promiseddate: timestamp>>"
)


def flatten_list(df: DataFrame, items: str, *nested: str) -> DataFrame:
    """One row per element of the list column ``items``; elements and the structs in ``nested`` become columns.

    A row whose list is empty or null stays, with nulls in the element's columns.
    Columns of the result must differ in name.
    """
    kept = [f"{c}.*" if c in nested else c for c in df.columns if c != items]
    return df.select("*", F.explode_outer(items).alias("_item")).select(*kept, "_item.*")


def read_order_documents(spark: SparkSession, path: str) -> DataFrame:
    """Order lines of JSON documents that may span many text lines, orders without lines included.

    Each file holds one document or a list of them, and one task reads it; many files of
    moderate size are read in parallel.  A file that isn't JSON stops the import.
    """
    docs = read_json(spark, path, ORDER_DOCUMENT, multiline=True, mode="FAILFAST")
    return flatten_list(docs, "lines", "customer")
