"""Streaming jobs over the sales message log.

Sources: a broker topic (``stream_topic``) or, for replay and tests, a
folder of Parquet message files with the log's columns (``stream_files``).
Sinks are checkpointed, so a restarted query resumes where it stopped:
file sinks commit each micro-batch once, and the keyed totals table is
written per batch id, so a re-run batch replaces its own output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from orderflow.operators.mutations import latest_by_key
from orderflow.plans.sales import CSV_TOPIC, JSON_TOPIC, decode_json_sales
from orderflow.session import load, run_dir, table_path
from orderflow.sources.files import read_text_lines_csv

STREAM_JSON_SCHEMA = StructType(
    [
        StructField("transactionId", StringType()),
        StructField("customerId", IntegerType()),
        StructField("amountPaid", DoubleType()),
    ]
)
DECODE_AS_OF = dt.date(2026, 1, 31)
RAW_LINES_TRIGGER = "10 seconds"


def stream_files(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Stream of message rows from Parquet files arriving in ``folder``.

    A batch takes all files that are there, or ``max_files`` of them.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stream_topic(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Subscribe to a broker topic; key and value as text with the log's column names."""
    df = spark.readStream.format("kafka").options(**{"kafka.bootstrap.servers": servers, "subscribe": topic}, **options).load()
    return df.select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts")
    )


def message_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales message table of a data folder, a file or a folder of part files, replayed as a stream."""
    schema = load(spark, data_dir, "sale_messages").schema
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, "sale_messages"))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream_files(spark, path.toString(), schema)
    return stream_files(spark, data_dir, schema, file_glob="sale_messages.parquet")


# ---------------------------------------------------------------- running totals

_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def sale_amounts(messages: DataFrame) -> DataFrame:
    """Customer (field 1 as written) and amount (field 3, a decimal number) of CSV messages.

    Header and trailer lines are not skipped: their field 1 forms groups too.
    """
    fields = F.split(F.col("value"), ",", -1)
    amount_text = F.trim(F.get(fields, 3))
    return messages.where(F.col("topic") == CSV_TOPIC).select(
        F.get(fields, 1).alias("customerId"),
        F.when(amount_text.rlike(_DECIMAL_TEXT), amount_text.cast("double")).alias("amount"),
    )


def running_totals(amounts: DataFrame) -> DataFrame:
    """Stateful running sum and count per customer; state holds one row per customer."""
    return amounts.groupBy("customerId").agg(F.sum("amount").alias("total"), F.count("amount").alias("n"))


#: Batches after which a totals table is summed up in a snapshot.
SNAPSHOT_EVERY = 50


def write_totals_batch(
    table_dir: str,
    snapshot_every: int = SNAPSHOT_EVERY,
    keys: tuple[str, ...] = ("customerId",),
    merge: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None,
):
    """``foreachBatch`` sink: each micro-batch's changed groups go to a folder of their own.

    A snapshot of the latest rows replaces every ``snapshot_every`` batches.  Their folders
    are then written anew, one round later, so that the table never has more than
    twice as many and two snapshots.  What a batch reads is never what it writes: a batch
    re-run after a restart gives the same folders, and no change is lost or counted twice.

    ``merge(changed, before)`` makes the rows to write from those of the batch and the
    table as earlier batches left it (None for the first).  By default the batch's rows
    are written as they are.
    """

    def sink(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        turn, place = divmod(batch_id, snapshot_every)
        this, last = turn % 2, (turn - 1) % 2
        if turn and not place:
            pieces = [f"{table_dir}/piece=batch-{last}-{k}" for k in range(snapshot_every)] + ([f"{table_dir}/piece=snapshot-{last}"] if turn > 1 else [])
            latest = latest_by_key(spark.read.parquet(*pieces), list(keys), "batch_id")
            latest.write.mode("overwrite").parquet(f"{table_dir}/piece=snapshot-{this}")
        own = f"batch-{this}-{place}"
        if merge:
            before = latest_by_key(spark.read.parquet(table_dir).where(F.col("piece") != own).drop("piece"), list(keys), "batch_id").drop("batch_id") if batch_id else None
            changed = merge(changed, before)
        changed.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table_dir}/piece={own}")

    return sink


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keyed totals table: the latest written row of each customer, from snapshots and batches alike."""
    log = spark.read.parquet(table_dir)
    latest = latest_by_key(log.select("customerId", "batch_id", "total", "n"), ["customerId"], "batch_id")
    return latest.select("customerId", "total", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("avg"))


def start_running_totals(
    messages: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None, mode: str = "update", snapshot_every: int = SNAPSHOT_EVERY
) -> StreamingQuery:
    """Start the running-totals stream into the keyed totals table.

    ``update`` emits only the groups a micro-batch changed; ``complete`` emits
    every group each time.  The keyed table ends the same either way.
    """
    return (
        running_totals(sale_amounts(messages))
        .writeStream.outputMode(mode)
        .foreachBatch(write_totals_batch(table_dir, snapshot_every))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log through the running-totals stream and read the keyed totals."""
    base = run_dir(spark, "sales_running_totals")
    q = start_running_totals(message_log_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return read_totals(spark, f"{base}/table")


# ---------------------------------------------------------------- decode and publish


def decoded_json_messages(messages: DataFrame, as_of: dt.date = DECODE_AS_OF) -> DataFrame:
    """JSON messages decoded into typed columns, stamped with the processing date as text."""
    json_msgs = messages.where(F.col("topic") == JSON_TOPIC)
    decoded = decode_json_sales(json_msgs, schema=STREAM_JSON_SCHEMA, keep=["offset"])
    return decoded.select("offset", *[f.name for f in STREAM_JSON_SCHEMA.fields], F.lit(as_of.isoformat()).alias("date"))


def publish_payload(decoded: DataFrame) -> DataFrame:
    """Each decoded message as JSON text; null keys are left out."""
    return decoded.select(F.to_json(F.struct("transactionId", "customerId", "amountPaid", "date")).alias("value"))


def start_file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None, **options) -> StreamingQuery:
    """Start a checkpointed append stream into a folder of files."""
    return (
        df.writeStream.format(fmt)
        .outputMode("append")
        .options(path=path, checkpointLocation=checkpoint, **options)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_topic_sink(payload: DataFrame, servers: str, topic: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish ``value`` as binary payloads to a broker topic, checkpointed."""
    return (
        payload.select(F.col("value").cast("binary").alias("value"))
        .writeStream.format("kafka")
        .options(**{"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint})
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stream_decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the JSON-decoding stream and read its output folder."""
    base = run_dir(spark, "sales_json_decoded")
    q = start_file_sink(decoded_json_messages(message_log_stream(spark, data_dir)), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def stream_raw_lines_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw CSV message lines to CSV files every 10 seconds; read the folder back."""
    base = run_dir(spark, "sales_raw_lines")
    lines = message_log_stream(spark, data_dir).where(F.col("topic") == CSV_TOPIC).select("value")
    q = start_file_sink(
        lines, f"{base}/out", f"{base}/checkpoint", fmt="csv", trigger={"processingTime": RAW_LINES_TRIGGER},
        header="false", quoteAll="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    )
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return read_text_lines_csv(spark, f"{base}/out")


STREAM_RUNNING_TOTALS_SQL = r"""
select customerId, sum(amount) as total, avg(amount) as avg
from (select string_split(value, ',')[2] as customerId,
             case when regexp_full_match(trim(string_split(value, ',')[4]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                  then trim(string_split(value, ',')[4])::double end as amount
      from sale_messages where topic = 'sales-csv')
group by customerId
"""

STREAM_RAW_LINES_TO_FILES_SQL = "select value from sale_messages where topic = 'sales-csv'"
