"""Catalog tables: managed, partitioned and bucketed tables and positional inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def mark_empty(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with text that partition columns can hold: empty text becomes ``~``.

    Spark stores empty and null partition values alike.  Text that begins with ``~``
    gets another one, so that :func:`restore_empty` gives back every value.
    """
    return df.withColumns({c: F.when((F.col(c) == "") | F.col(c).startswith("~"), F.concat(F.lit("~"), c)).otherwise(F.col(c)) for c in columns})


def restore_empty(df: DataFrame, columns: list[str]) -> DataFrame:
    """The values before :func:`mark_empty`."""
    return df.withColumns({c: F.regexp_replace(c, "^~", "") for c in columns})


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table."""
    return spark.table(name)


def save_table(df: DataFrame, name: str, fmt: str = "parquet", mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Create, replace or append to a managed table."""
    if partition_by:  # else every task writes a file for each partition
        df = df.hint("rebalance", *(F.col(c) for c in partition_by))
    w = df.write.format(fmt).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def insert_into(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert by column position into an existing table."""
    df.write.insertInto(name, overwrite=overwrite)


def insert_dynamic_partitions(df: DataFrame, name: str) -> None:
    """Overwrite only the partitions present in ``df``; others keep their rows.

    Partition columns must come last in ``df``, as for any positional insert.
    Rows of one partition are brought together first, in pieces of bounded size, so
    that the number of files follows the data and not the tasks.
    """
    spark = df.sparkSession
    partitions = sum(c.isPartition for c in spark.catalog.listColumns(name))
    if partitions:
        df = df.hint("rebalance", *(F.col(c) for c in df.columns[-partitions:]))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def save_bucketed(df: DataFrame, name: str, buckets: int, bucket_by: list[str], partition_by: list[str] | None = None, sort_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Hash-bucketed managed table, optionally inside partitions.

    Joins and aggregations on the bucket columns between tables with the same
    bucket count read matching buckets without a shuffle.
    """
    # rows of one bucket meet before the write, else every task writes a file for each; large buckets are split
    bucket = F.pmod(F.hash(*bucket_by), F.lit(buckets))
    df = df.withColumn("_bucket", bucket).hint("rebalance", *(F.col(c) for c in partition_by or []), F.col("_bucket")).drop("_bucket")
    w = df.write.format(fmt).mode("overwrite").bucketBy(buckets, *bucket_by)
    if sort_by:
        w = w.sortBy(*sort_by)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog knows the table."""
    return spark.catalog.tableExists(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_table(spark: SparkSession, name: str, schema_ddl: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Create an empty managed table from a DDL column list, optionally partitioned."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING {fmt}{parts}")


def list_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    """Names of the catalog's tables (of one database, or the current one)."""
    return [t.name for t in spark.catalog.listTables(database)]
