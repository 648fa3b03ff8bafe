"""Storage jobs: columnar, JSON and XML round trips, catalog tables
(partitioned and bucketed) and a cached set of named planning tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderflow.plans.linking import LINKING_TABLES, LinkingRun
from orderflow.session import load, run_dir, run_table_name
from orderflow.sources import catalog, files

# Full precision for timestamps written as text (the default keeps milliseconds).
MICROS_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def columnar_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand lines written as zstd Parquet and as ORC; returns the ORC copy read back."""
    lines = load(spark, data_dir, "demand_lines")
    base = run_dir(spark, "demand_lines_columnar")
    files.write_parquet(lines, f"{base}/parquet", compression="zstd")
    files.write_orc(lines, f"{base}/orc")
    return spark.read.orc(f"{base}/orc")


EXPORT_COLUMNS = ["order_id", "line", "part_name", "quantity", "status", "u_createdate"]


def export_order_lines_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines as JSON Lines (null fields left out), read back with the same schema."""
    current = LinkingRun.load(spark, data_dir).current
    path = run_dir(spark, "current_order_lines_json")
    current.write.option("timestampFormat", MICROS_TIMESTAMP).json(path)
    back = spark.read.schema(current.schema).option("timestampFormat", MICROS_TIMESTAMP).json(path)
    return back.select(*EXPORT_COLUMNS)


ORDER_COLUMNS = ["id", "type", "type_controlset", "customer_id", "customer_site", "u_salesorderuserstatus"]


def xml_round_trip_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers as XML, one ``order`` element each, loaded back with an all-text schema."""
    orders = load(spark, data_dir, "demand_orders")
    path = run_dir(spark, "demand_orders_xml")
    files.write_xml(orders, path, row_tag="order", root_tag="orders")
    schema = StructType([StructField(c, StringType()) for c in ORDER_COLUMNS])
    return files.read_xml(spark, path, "order", schema)


def save_partitioned_actuals(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Actuals as a managed table partitioned by business unit, then scanned.

    Spark stores an empty partition value like a null one, so empty units are
    marked in the table; every value comes back as it was.
    """
    acts = load(spark, data_dir, "demand_actuals")
    table, unit = table or run_table_name("demand_actuals_by_unit"), ["u_business_unit"]
    catalog.save_table(catalog.mark_empty(acts, unit), table, mode="overwrite", partition_by=unit)
    return catalog.restore_empty(spark.table(table), unit).select(*acts.columns)


def bucket_order_lines(spark: SparkSession, data_dir: str, table: str | None = None, buckets: int = 16) -> DataFrame:
    """Demand lines bucketed by order id inside business-unit partitions.

    Later joins and aggregations on ``order_id`` against a table bucketed the
    same way read matching buckets and skip the shuffle.
    """
    lines = load(spark, data_dir, "demand_lines")
    table, unit = table or run_table_name("demand_lines_bucketed"), ["u_business_unit"]
    catalog.save_bucketed(catalog.mark_empty(lines, unit), table, buckets, ["order_id"], partition_by=unit)
    return catalog.restore_empty(spark.table(table), unit).select(*lines.columns)


def cache_tables(spark: SparkSession, data_dir: str, names: list[str], level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> dict[str, DataFrame]:
    """Load, persist and register each table as a temporary view under its own name."""
    cached = {}
    for name in names:
        df = load(spark, data_dir, name).persist(level)
        df.createOrReplaceTempView(name)
        cached[name] = df
    return cached


def release_tables(spark: SparkSession, cached: dict[str, DataFrame]) -> None:
    """Drop the views and free the cached data of :func:`cache_tables`."""
    for name, df in cached.items():
        spark.catalog.dropTempView(name)
        df.unpersist()


def cache_planning_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache and register every planning table; report each one's row count, then release them.

    The counts are computed through the registered names, so they are what
    later queries by name would see.
    """
    cached = cache_tables(spark, data_dir, LINKING_TABLES)
    try:
        counts = None
        for name in LINKING_TABLES:
            one = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tablename"), "rows")
            counts = one if counts is None else counts.unionByName(one)
        path = run_dir(spark, "planning_table_counts")
        counts.write.parquet(path)
    finally:
        release_tables(spark, cached)
    return spark.read.parquet(path)


# Round trips return their input unchanged.
COLUMNAR_ROUND_TRIP_SQL = "select * from demand_lines"
BUCKET_ORDER_LINES_SQL = "select * from demand_lines"
SAVE_PARTITIONED_ACTUALS_SQL = "select * from demand_actuals"

CACHE_PLANNING_TABLES_SQL = " union all ".join(
    f"select '{name}' as tablename, count(*) as rows from {name}" for name in LINKING_TABLES
)
XML_ROUND_TRIP_ORDERS_SQL = "select * from demand_orders"
