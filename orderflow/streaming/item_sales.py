"""Sales per item and day, kept current from the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.dates import utc_day
from orderflow.operators.mutations import latest_by_key
from orderflow.plans.sales_ledger import SALES_LEDGER_SQL, decode_sales
from orderflow.session import run_dir
from orderflow.streaming.sales_stream import SNAPSHOT_EVERY, message_log_stream, start_file_sink, write_totals_batch

GROUP = ("day", "itemId")


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """The first message of each transaction, and the time of the last batch that had one.

    The state holds one row per transaction for good, since a message may be delivered
    again at any time.  ``seen`` is the time of the batch that brought a message; a batch
    run again after a restart has the same one.
    """
    valid = decoded.where("problem is null").withColumn("seen", F.current_timestamp())
    sale = F.struct("offset", "seen", utc_day("ts").alias("day"), "itemId", "amountPaid")
    return valid.groupBy("transactionId").agg(F.min(sale).alias("sale"), F.max("seen").alias("last_seen"))


def add_sales(changed: DataFrame, before: DataFrame | None) -> DataFrame:
    """New totals of the groups that got sales in this batch; transactions of earlier batches add nothing."""
    new = changed.where("sale.seen = last_seen").select("sale.*").groupBy(*GROUP).agg(F.count("*").alias("sales"), F.sum("amountPaid").alias("amount"))
    if before is None:
        return new
    old = before.select(*[F.col(c).alias(f"old_{c}") for c in (*GROUP, "sales", "amount")])
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in GROUP]
    return new.join(old, same, "left").select(*GROUP, *[(F.col(c) + F.coalesce(f"old_{c}", F.lit(0))).alias(c) for c in ("sales", "amount")])


def start_item_sales(messages: DataFrame, base: str, trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> list[StreamingQuery]:
    """Start the stream into the keyed table ``base/table``, and that of bad messages into ``base/rejected``.

    Messages must come in the order of their offsets, from batch to batch; within a batch
    any order will do.  A late message counts on its own day, however late it is.
    """
    decoded = decode_sales(messages)
    totals = (
        first_deliveries(decoded)
        .writeStream.outputMode("update")
        .foreachBatch(write_totals_batch(f"{base}/table", snapshot_every, GROUP, add_sales))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    rejected = decoded.where("problem is not null").select("topic", "partition", "offset", "ts", "value", "problem")
    return [totals, start_file_sink(rejected, f"{base}/rejected", f"{base}/rejected-checkpoint", trigger=trigger)]


def read_item_sales(spark: SparkSession, base: str) -> DataFrame:
    """The keyed table as it stands: one row per day and item."""
    return latest_by_key(spark.read.parquet(f"{base}/table").drop("piece"), list(GROUP), "batch_id").select(*GROUP, "sales", "amount")


def stream_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the message log through the stream and read sales per item and day."""
    base = run_dir(spark, "item_sales")
    for query in start_item_sales(message_log_stream(spark, data_dir), base):
        query.awaitTermination()
    return read_item_sales(spark, base)


STREAM_ITEM_SALES_SQL = f"""
select timezone('UTC', ts)::date as day, itemId, count(*) as sales, sum(amountPaid) as amount from ({SALES_LEDGER_SQL}) group by 1, 2
"""
