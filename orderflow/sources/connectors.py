"""Connectors to external stores: wide-column, document, message broker and object store.

These pass format and options straight to Spark's generic reader and writer;
the connector packages (Cassandra, MongoDB, Kafka, S3A) must be on the
cluster's class path.  Credentials come from the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CASSANDRA = "org.apache.spark.sql.cassandra"
MONGO = "mongodb"
KAFKA = "kafka"


def read_keyed_store(spark: SparkSession, keyspace: str, table: str, fmt: str = CASSANDRA, **options) -> DataFrame:
    """Scan a table of a wide-column store."""
    return spark.read.format(fmt).options(keyspace=keyspace, table=table, **options).load()


def write_keyed_store(df: DataFrame, keyspace: str, table: str, truncate: bool = False, fmt: str = CASSANDRA, **options) -> None:
    """Append, or truncate and load.  The store collapses repeated keys, so
    callers dedupe by key before writing."""
    w = df.write.format(fmt).options(keyspace=keyspace, table=table, **options)
    if truncate:
        w = w.mode("overwrite").option("confirm.truncate", "true")
    else:
        w = w.mode("append")
    w.save()


def load_keyed_tables(tables: dict[str, DataFrame], keyspace: str, truncate: bool = True, fmt: str = CASSANDRA, **options) -> None:
    """Load several tables into a keyed store, one write per table."""
    for name, df in tables.items():
        write_keyed_store(df, keyspace, name, truncate=truncate, fmt=fmt, **options)


def read_documents(spark: SparkSession, database: str, collection: str, fmt: str = MONGO, **options) -> DataFrame:
    """Scan a document collection."""
    return spark.read.format(fmt).options(database=database, collection=collection, **options).load()


def write_documents(df: DataFrame, database: str, collection: str, fmt: str = MONGO, **options) -> None:
    """Append documents to a collection."""
    df.write.format(fmt).mode("append").options(database=database, collection=collection, **options).save()


def read_topic(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Bounded read of a topic; key and value decoded to text."""
    df = spark.read.format(KAFKA).options(**{"kafka.bootstrap.servers": servers, "subscribe": topic}, **options).load()
    return df.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("ts"),
    )


def write_topic(df: DataFrame, servers: str, topic: str, **options) -> None:
    """Batch publish; ``df`` carries ``value`` (and optionally ``key``)."""
    df.write.format(KAFKA).options(**{"kafka.bootstrap.servers": servers, "topic": topic}, **options).save()


def stamp_load_date(df: DataFrame, as_of: dt.date, name: str = "load_date") -> DataFrame:
    """Add a constant load-date column."""
    return df.withColumn(name, F.lit(as_of))


def object_store_copy(spark: SparkSession, src_uri: str, dst_uri: str, as_of: dt.date) -> None:
    """Read CSV with a header from one prefix, add a load date, write CSV to another prefix.

    Works for any Hadoop file system URI (``s3a://``, ``abfss://``, ``hdfs://``,
    ``file:``) whose connector is configured on the cluster.
    """
    from orderflow.sources.files import write_csv

    df = spark.read.options(header=True).csv(src_uri)
    write_csv(stamp_load_date(df, as_of), dst_uri, header=True)
