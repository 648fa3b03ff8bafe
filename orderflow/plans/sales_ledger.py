"""One clean table of sales from both message formats, and customer statements from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.dates import utc_day
from orderflow.plans.sales import CSV_TOPIC, JSON_TOPIC, decode_json_sales, parse_sales_lines, topic_values
from orderflow.session import load, written

_SALE = ["transactionId", "customerId", "itemId", "amountPaid"]
_MESSAGE = ["topic", "partition", "offset", "ts", "value"]


def decode_sales(messages: DataFrame) -> DataFrame:
    """Sales of the delimited and the JSON topic with one set of types, next to their messages.

    ``problem`` says why a message is no valid sale: it lacks a transaction id or an
    amount that can be read, or isn't a JSON object.  It is null for valid ones.
    Header and trailer lines and messages of other topics are left out.
    """
    lines = parse_sales_lines(topic_values(messages, CSV_TOPIC), keep=_MESSAGE)
    objects = decode_json_sales(topic_values(messages, JSON_TOPIC), keep=_MESSAGE).withColumn("transactionId", F.trim("transactionId").try_cast("bigint"))
    both = lines.withColumn("corrupt", F.lit(None).cast("string")).unionByName(objects)
    problems = F.concat_ws(
        ", ",
        F.when(F.col("corrupt").isNotNull(), "not a JSON object"),
        F.when(F.col("corrupt").isNull() & F.col("transactionId").isNull(), "no transaction id"),
        F.when(F.col("corrupt").isNull() & F.col("amountPaid").isNull(), "no amount"),
    )
    typed = [F.col("transactionId"), F.col("customerId").cast("bigint"), F.col("itemId").cast("bigint"), F.col("amountPaid")]
    return both.select(*_MESSAGE, *typed, F.when(problems != "", problems).alias("problem"))


def ledger_of(messages: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sales ledger, and the rejected messages with the reason of each.

    A sale delivered several times counts once, as its message with the smallest
    offset has it.  Copies meet as one row for each task that read any.
    """
    decoded = decode_sales(messages)
    sale = F.struct("offset", "topic", "ts", "customerId", "itemId", "amountPaid")
    first = decoded.where("problem is null").groupBy("transactionId").agg(F.min(sale).alias("sale")).select("transactionId", "sale.*")
    names = customers.select(F.col("c_custkey").cast("bigint").alias("customerId"), F.col("c_name").alias("customer_name"))
    ledger = first.join(names, "customerId", "left").select("transactionId", "topic", "offset", "ts", "customerId", "customer_name", "itemId", "amountPaid")
    return ledger, decoded.where("problem is not null").select(*_MESSAGE, "problem")


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all sales messages; the rejected messages are written to a table of their own."""
    ledger, rejected = ledger_of(load(spark, data_dir, "sale_messages"), load(spark, data_dir, "customer"))
    written(rejected, "rejected-sale-messages")
    return ledger


SALES_LEDGER_SQL = """
with csv as (
  select "offset", topic, ts, try_cast(trim(string_split(value, ',')[1]) as bigint) as tid,
         try_cast(trim(string_split(value, ',')[2]) as integer)::bigint as cid,
         try_cast(trim(string_split(value, ',')[3]) as integer)::bigint as item,
         try_cast(trim(string_split(value, ',')[4]) as double) as amount
  from sale_messages
  where topic = 'sales-csv' and not starts_with(value, 'transactionId') and not starts_with(value, 'Count')),
objects as (select * from sale_messages where topic = 'sales-json' and json_valid(value)),
json as (
  select "offset", topic, ts, try_cast(trim(json_extract_string(value, '$.transactionId')) as bigint) as tid,
         try_cast(json_extract_string(value, '$.customerId') as bigint) as cid,
         try_cast(json_extract_string(value, '$.itemId') as bigint) as item,
         try_cast(json_extract_string(value, '$.amountPaid') as double) as amount
  from objects where json_type(value) = 'OBJECT'),
sale as (
  select * from (select * from csv union all select * from json) where tid is not null and amount is not null
  qualify row_number() over (partition by tid order by "offset") = 1)
select tid as transactionId, topic, "offset", ts, cid as customerId, c_name as customer_name, item as itemId, amount as amountPaid
from sale left join customer on c_custkey = cid
"""


def define_discount(spark: SparkSession) -> None:
    """Make ``discount_granted(amount)`` callable from SQL text in this session.

    It is plain SQL, which Spark plans like any other expression: no Python runs for it.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION discount_granted(amount DOUBLE) RETURNS DOUBLE "
        "COMMENT 'Discount of one sale: a tenth below 2000, a fifth from there on' "
        "RETURN CASE WHEN amount < 2000 THEN amount * 0.10D ELSE amount * 0.20D END"
    )


def statements_of(ledger: DataFrame) -> DataFrame:
    """One row per customer and UTC month of the ledger, with the net amount of the year so far.

    Sales without a customer belong to one of their own.  A year's running sum sees
    twelve rows at most, as sales are added up by month before.
    """
    spark = ledger.sparkSession
    define_discount(spark)
    sales = ledger.withColumn("month", F.date_format(utc_day("ts"), "yyyy-MM"))
    by_month = spark.sql(
        "SELECT customerId, month, max(customer_name) AS customer_name, count(*) AS sales, sum(amountPaid) AS amount, "
        "sum(discount_granted(amountPaid)) AS discount FROM {sales} GROUP BY customerId, month",
        sales=sales,
    )
    year = Window.partitionBy("customerId", F.substring("month", 1, 4)).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return by_month.withColumn("net", F.col("amount") - F.col("discount")).withColumn("year_to_date", F.sum("net").over(year))


def monthly_customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, discount and net amount of each customer by month, and the year to date."""
    return statements_of(sales_ledger(spark, data_dir))


MONTHLY_CUSTOMER_STATEMENTS_SQL = f"""
with ledger as ({SALES_LEDGER_SQL}),
months as (
  select customerId, strftime(timezone('UTC', ts), '%Y-%m') as month, max(customer_name) as customer_name, count(*) as sales,
         sum(amountPaid) as amount, sum(case when amountPaid < 2000 then amountPaid * 0.10 else amountPaid * 0.20 end) as discount
  from ledger group by 1, 2)
select *, amount - discount as net,
       sum(amount - discount) over (partition by customerId, month[1:4] order by month) as year_to_date
from months
"""
