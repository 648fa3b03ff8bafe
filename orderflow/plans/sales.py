"""Sales message jobs: decode the CSV and JSON payloads of the sales message
log and summarise, price and rank the sales they carry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from orderflow.functions import pricing, udfs
from orderflow.operators.aggregates import nth_highest_rows
from orderflow.session import load
from orderflow.sources.files import decode_csv_column, split_typed

CSV_TOPIC = "sales-csv"
JSON_TOPIC = "sales-json"
# Lines of a delimited sales file that are not sales: the header and the trailer.
SKIP_PREFIXES = ("transactionId", "Count")

SALES_SCHEMA = StructType(
    [
        StructField("transactionId", LongType()),
        StructField("customerId", IntegerType()),
        StructField("itemId", IntegerType()),
        StructField("amountPaid", DoubleType()),
    ]
)
JSON_SALES_SCHEMA = StructType(
    [
        StructField("transactionId", StringType()),
        StructField("customerId", LongType()),
        StructField("itemId", LongType()),
        StructField("amountPaid", DoubleType()),
    ]
)
CSV_EXPORT_SCHEMA = "transactionId string, customerId bigint, itemId bigint, amountPaid double"


def topic_values(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic."""
    return messages.where(F.col("topic") == topic)


def parse_sales_lines(lines: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Delimited sales lines to typed sales, skipping header and trailer lines."""
    for p in SKIP_PREFIXES:
        lines = lines.where(~F.col(col).startswith(p))
    return split_typed(lines, col, SALES_SCHEMA, ",", keep=keep)


def delimited_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales from the CSV topic of the message log (header and trailer lines skipped)."""
    return parse_sales_lines(topic_values(load(spark, data_dir, "sale_messages"), CSV_TOPIC))


def sale_discounts_and_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount, spend tier, amount with tax and with surcharge of each delimited sale."""
    sales = delimited_sales(spark, data_dir)
    a = F.col("amountPaid")
    return sales.select(
        "transactionId",
        "amountPaid",
        pricing.tiered_discount(a).alias("discount"),
        pricing.spend_tier(a).alias("tier"),
        pricing.with_tax(a).alias("with_tax"),
        pricing.plus_surcharge(a).alias("plus_50"),
    )


def sale_amounts_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount of each delimited sale and what remains to pay with tax, by user functions called from SQL."""
    udfs.register(spark, "sale_discount", udfs.discount_series, "double")
    udfs.register(spark, "amount_with_tax", udfs.amount_with_tax_series, "double")
    return spark.sql(
        "SELECT transactionId, amountPaid, sale_discount(amountPaid) AS discount, "
        "amount_with_tax(amountPaid - sale_discount(amountPaid), double({tax})) AS to_pay FROM {sales}",
        sales=delimited_sales(spark, data_dir),
        tax=pricing.TAX_AMOUNT,
    )


def sales_message_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount, number and largest amount of the delimited sales in the log."""
    sales = delimited_sales(spark, data_dir)
    return sales.agg(
        F.sum("amountPaid").alias("total_amount"), F.count(F.lit(1)).alias("sales"), F.max("amountPaid").alias("max_amount")
    )


def second_highest_sale_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale at its customer's second-highest distinct amount (hot customers safe)."""
    return nth_highest_rows(delimited_sales(spark, data_dir), ["customerId"], "amountPaid", 2)


LOOKBACK_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def topic_lookback_sales_of(messages: DataFrame, as_of: dt.datetime = LOOKBACK_AS_OF, days: int = 30) -> DataFrame:
    """Recent CSV messages of a bounded topic read, decoded into sales columns."""
    since = as_of - dt.timedelta(days=days)
    recent = topic_values(messages, CSV_TOPIC).where(F.col("ts") >= F.lit(since))
    fields = ", ".join(f"{f.name} string" for f in SALES_SCHEMA)
    record = decode_csv_column(recent, "value", fields, keep=["offset", "msg_key"])
    return record.select("offset", "msg_key", *[F.trim(f.name).try_cast(f.dataType).alias(f.name) for f in SALES_SCHEMA])


def topic_lookback_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV sales messages of the last 30 days before the as-of instant, decoded."""
    return topic_lookback_sales_of(load(spark, data_dir, "sale_messages"))


def decode_json_sales(
    lines: DataFrame, col: str = "value", schema: StructType = JSON_SALES_SCHEMA, corrupt_col: str | None = "corrupt", keep: list[str] | None = None
) -> DataFrame:
    """Decode JSON objects; any line that is not a complete JSON object goes to ``corrupt_col``.

    Only objects count: arrays, scalars, blank and truncated lines are corrupt.
    Missing fields and JSON nulls give null; other fields are ignored.
    """
    v = F.col(col)
    # the second test fails if anything follows the object
    is_object = F.json_object_keys(v).isNotNull() & F.coalesce(F.json_array_length(F.concat(F.lit("["), v, F.lit("]"))) == 1, F.lit(False))
    parsed = F.from_json(v, schema)
    out = [F.col(k) for k in (keep or [])] + [F.when(is_object, parsed[f.name]).alias(f.name) for f in schema.fields]
    if corrupt_col:
        out.append(F.when(~is_object | v.isNull(), v).alias(corrupt_col))
    return lines.select(*out)


SALE_DISCOUNTS_AND_TIERS_SQL = """
with lines as (select value from sale_messages
               where topic = 'sales-csv' and not starts_with(value, 'transactionId') and not starts_with(value, 'Count')),
sales as (select try_cast(trim(string_split(value, ',')[1]) as bigint) as transactionId,
                 try_cast(trim(string_split(value, ',')[4]) as double) as amountPaid from lines)
select transactionId, amountPaid,
  case when amountPaid < 2000 then amountPaid * 0.10 else amountPaid * 0.20 end as discount,
  case when amountPaid > 2500 then 'ExtraPrime' when amountPaid between 1000 and 2500 then 'Prime' else 'NonPrime' end as tier,
  amountPaid + 200 as with_tax, amountPaid + 50 as plus_50
from sales
"""

SALE_AMOUNTS_BY_FUNCTION_SQL = """
with lines as (select value from sale_messages
               where topic = 'sales-csv' and not starts_with(value, 'transactionId') and not starts_with(value, 'Count')),
sales as (select try_cast(trim(string_split(value, ',')[1]) as bigint) as transactionId,
                 try_cast(trim(string_split(value, ',')[4]) as double) as amountPaid from lines),
d as (select *, case when amountPaid < 2000 then amountPaid * 0.10 else amountPaid * 0.20 end as discount from sales)
select transactionId, amountPaid, discount, amountPaid - discount + 200 as to_pay from d
"""

SALES_MESSAGE_TOTALS_SQL = """
with lines as (select value from sale_messages
               where topic = 'sales-csv' and not starts_with(value, 'transactionId') and not starts_with(value, 'Count'))
select sum(try_cast(trim(string_split(value, ',')[4]) as double)) as total_amount, count(*) as sales,
       max(try_cast(trim(string_split(value, ',')[4]) as double)) as max_amount
from lines
"""

SECOND_HIGHEST_SALE_PER_CUSTOMER_SQL = """
with lines as (select value from sale_messages
               where topic = 'sales-csv' and not starts_with(value, 'transactionId') and not starts_with(value, 'Count')),
sales as (select try_cast(trim(string_split(value, ',')[1]) as bigint) as transactionId,
                 try_cast(trim(string_split(value, ',')[2]) as integer) as customerId,
                 try_cast(trim(string_split(value, ',')[3]) as integer) as itemId,
                 try_cast(trim(string_split(value, ',')[4]) as double) as amountPaid from lines),
ranked as (select *, dense_rank() over (partition by customerId order by amountPaid desc) as r
           from sales where amountPaid is not null)
select transactionId, customerId, itemId, amountPaid from ranked where r = 2
"""

TOPIC_LOOKBACK_SALES_SQL = """
select "offset", msg_key,
  try_cast(trim(string_split(value, ',')[1]) as bigint) as transactionId,
  try_cast(trim(string_split(value, ',')[2]) as integer) as customerId,
  try_cast(trim(string_split(value, ',')[3]) as integer) as itemId,
  try_cast(trim(string_split(value, ',')[4]) as double) as amountPaid
from sale_messages
where topic = 'sales-csv' and ts >= timestamptz '2025-12-02 00:00:00+00'
"""


def read_json_sales(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of JSON Lines sales files; lines that are not objects go to ``corrupt``."""
    return decode_json_sales(spark.read.schema("value string").text(path))


def copy_json_sales_to_csv(spark: SparkSession, json_path: str, csv_path: str) -> None:
    """Valid JSON sales records into one CSV file with a header; an existing folder is refused.

    One file means one writing task; the messages are decoded in many tasks before.
    """
    from orderflow.sources.files import write_csv

    good = read_json_sales(spark, json_path).where(F.col("corrupt").isNull()).drop("corrupt")
    write_csv(good, csv_path, header=True, files=1)


def redelivered_sales_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales payloads delivered more than once: deliveries, first offset and first and last arrival.

    Header and trailer lines of the CSV topic are not sales and are left out.
    One grouped aggregate per (topic, payload), combined on the map side.
    """
    msgs = load(spark, data_dir, "sale_messages")
    for p in SKIP_PREFIXES:
        msgs = msgs.where(~((F.col("topic") == CSV_TOPIC) & F.col("value").startswith(p)))
    grouped = msgs.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("offset").alias("first_offset"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return grouped.where(F.col("deliveries") > 1)


REDELIVERED_SALES_MESSAGES_SQL = """
select topic, value, count(*) as deliveries, min("offset") as first_offset, min(ts) as first_ts, max(ts) as last_ts
from sale_messages
where not (topic = 'sales-csv' and (starts_with(value, 'transactionId') or starts_with(value, 'Count')))
group by topic, value having count(*) > 1
"""


def daily_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: sales, amount and distinct customers, counting each sale once.

    Valid delimited sales (with an id and an amount) are deduplicated by
    transaction id, keeping the earliest arrival, so broker redeliveries do not
    count twice.  Both steps are mergeable aggregates combined per task.
    """
    from orderflow.functions.dates import utc_day

    msgs = topic_values(load(spark, data_dir, "sale_messages"), CSV_TOPIC)
    sales = parse_sales_lines(msgs, keep=["ts"]).where(F.col("transactionId").isNotNull() & F.col("amountPaid").isNotNull())
    first = sales.groupBy("transactionId").agg(F.min(F.struct("ts", "amountPaid", "customerId")).alias("_f"))
    return first.groupBy(utc_day("_f.ts").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("_f.amountPaid").alias("total_amount"),
        F.countDistinct("_f.customerId").alias("customers"),
    )


DAILY_SALES_TOTALS_SQL = """
with s as (
  select ts, try_cast(trim(string_split(value, ',')[1]) as bigint) as tid,
         try_cast(trim(string_split(value, ',')[2]) as integer) as cid,
         try_cast(trim(string_split(value, ',')[4]) as double) as amt
  from sale_messages
  where topic = 'sales-csv' and not starts_with(value, 'transactionId') and not starts_with(value, 'Count')),
f as (select tid, min(ts) as ts, arg_min(amt, ts) as amt, arg_min(cid, ts) as cid
      from s where tid is not null and amt is not null group by tid)
select timezone('UTC', ts)::date as day, count(*) as sales, sum(amt) as total_amount, count(distinct cid) as customers
from f group by 1
"""


def late_sales_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that arrived later than a message with a smaller offset in the same topic partition.

    ``prev_max_ts`` is the latest arrival among earlier offsets; ``late_seconds``
    is how far the message's own arrival lies before it, the margin a
    watermark would need.  Topic partitions are few and large, so the running
    maximum is computed across many tasks (see ``running_max_before``).
    """
    from orderflow.operators.windows import running_max_before

    msgs = load(spark, data_dir, "sale_messages").select("topic", "partition", "offset", "ts")
    marked = running_max_before(msgs, ["topic", "partition"], "offset", "ts", "prev_max_ts")
    late = marked.where(F.col("ts") < F.col("prev_max_ts"))
    return late.withColumn("late_seconds", (F.unix_micros("prev_max_ts") - F.unix_micros("ts")) / 1e6)


LATE_SALES_MESSAGES_SQL = """
select topic, "partition", "offset", ts, prev_max_ts, epoch_us(prev_max_ts) / 1e6 - epoch_us(ts) / 1e6 as late_seconds
from (select topic, "partition", "offset", ts,
             max(ts) over (partition by topic, "partition" order by "offset"
                           rows between unbounded preceding and 1 preceding) as prev_max_ts
      from sale_messages)
where ts < prev_max_ts
"""
