"""Keyed table maintenance jobs: latest versions, reviewed dedupes, deletes,
defaults and validation splits.  Each writing job produces a new table
version in a fresh folder under the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.text import strip_ws
from orderflow.operators import mutations, quality
from orderflow.session import load, run_dir

LINE_KEY = ["order_id", "line"]


def write_version(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as the next version of a table and read that version back."""
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def latest_line_versions_of(lines: DataFrame) -> DataFrame:
    """The latest version of each (order, line)."""
    return mutations.latest_by_key(lines, LINE_KEY, "modified_date")


def latest_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line: its latest version."""
    return latest_line_versions_of(load(spark, data_dir, "demand_lines"))


def split_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a dedupe by (order, line) keeps, and the distinct rows it drops."""
    lines = load(spark, data_dir, "demand_lines")
    kept, dropped = mutations.split_duplicates(lines, LINE_KEY, "modified_date")
    return kept.withColumn("kept", F.lit(True)).unionByName(dropped.withColumn("kept", F.lit(False)))


def blocked_orders(orders: DataFrame) -> DataFrame:
    """Ids of orders whose user status is ``Blocked`` (white space and case ignored)."""
    return orders.where(F.lower(strip_ws("u_salesorderuserstatus")) == "blocked").select("id").distinct()


def delete_blocked_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand lines of orders not blocked, written as the next table version."""
    lines = load(spark, data_dir, "demand_lines")
    doomed = blocked_orders(load(spark, data_dir, "demand_orders"))
    remaining = mutations.delete_by_key(lines, doomed, lines.order_id == doomed.id)
    return write_version(remaining, "demand_lines")


DELETE_BLOCKED_ORDER_LINES_SQL = """
select * from demand_lines d
where d.order_id is null or d.order_id not in (
  select id from demand_orders where lower(trim(u_salesorderuserstatus, ' \t\n\r')) = 'blocked')
"""


def default_rule_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank activity flags of linking rules become ACTIVE, written back by rule id."""
    rules = load(spark, data_dir, "linking_rules")
    changes = quality.default_when_blank(rules.select("rule_id", "is_active"), "is_active", "ACTIVE")
    updated = write_version(mutations.upsert_columns(rules, changes, ["rule_id"]), "linking_rules")
    return updated.select("rule_id", "is_active")


DEFAULT_RULE_STATUS_SQL = """
select rule_id, case when is_active is null or regexp_full_match(lower(trim(is_active, ' \t\n\r')), '(null)?')
                     then 'ACTIVE' else is_active end as is_active
from linking_rules
"""

EXPECTED_UNIT = "APPLICATION"


def split_business_units(spark: SparkSession, data_dir: str, expected: str = EXPECTED_UNIT) -> DataFrame:
    """Hierarchy rows of the expected unit (repeats kept) and the distinct other rows, flagged."""
    hier = load(spark, data_dir, "product_hierarchy")
    valid, invalid = quality.split_valid(hier, "business_unit_id", expected)
    return valid.withColumn("valid", F.lit(True)).unionByName(invalid.withColumn("valid", F.lit(False)))


SPLIT_BUSINESS_UNITS_SQL = """
select net_element_version_id, business_unit_id, true as valid from product_hierarchy where business_unit_id = 'APPLICATION'
union all
select distinct net_element_version_id, business_unit_id, false as valid from product_hierarchy
where business_unit_id is distinct from 'APPLICATION'
"""
