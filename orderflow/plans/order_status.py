"""Where orders stand: their lines, what is overdue, and how the backlog of each site moves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.dates import utc_day
from orderflow.plans.table_versions import LINE_KEY, latest_line_versions_of
from orderflow.session import load

FOLLOW_UP_AS_OF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
BACKLOG_UNTIL = dt.date(2025, 12, 1)
DONE_STATUSES = ["historical", "shipment"]
HEADER_KEY = ["id", "type", "type_controlset"]
_DAY_MICROS = 86_400_000_000


def is_done() -> Column:
    """Whether the status says that a line has left; a null status doesn't."""
    return F.coalesce(F.lower(F.trim("status")).isin(*DONE_STATUSES), F.lit(False))


def order_headers(orders: DataFrame) -> DataFrame:
    """Customer and status of each order, whose repeated headers count once."""
    header = F.max(F.struct("customer_id", "u_salesorderuserstatus")).alias("header")
    return orders.groupBy(*HEADER_KEY).agg(header).select(*HEADER_KEY, "header.*")


def of_header(lines: DataFrame, headers: DataFrame) -> Column:
    """Condition that joins lines with the header of their order."""
    return (lines.order_id == headers.id) & (lines.order_type == headers.type) & (lines.order_type_controlset == headers.type_controlset)


def order_followup_report_of(lines: DataFrame, orders: DataFrame, as_of: dt.datetime = FOLLOW_UP_AS_OF) -> DataFrame:
    """Open lines whose promised (else requested) time is before ``as_of``, and by how many whole days."""
    wanted = ["order_type", "order_type_controlset", "part_name", "part_site", "quantity", "status", "u_actual_ship_date", "promiseddate", "requestdate"]
    latest = latest_line_versions_of(lines.select(*LINE_KEY, "modified_date", *wanted)).withColumn("due", F.coalesce("promiseddate", "requestdate"))
    overdue = latest.where(F.col("u_actual_ship_date").isNull() & ~is_done() & (F.col("due") < F.lit(as_of)))
    headers = order_headers(orders)
    days = F.floor((F.unix_micros(F.lit(as_of)) - F.unix_micros("due")) / _DAY_MICROS).cast("int")
    return overdue.join(headers, of_header(overdue, headers), "left").select(
        *LINE_KEY, "part_name", "part_site", "quantity", "due", days.alias("days_overdue"), "customer_id", "u_salesorderuserstatus"
    )


def order_followup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open order lines past their due date, for planners to follow up."""
    return order_followup_report_of(load(spark, data_dir, "demand_lines"), load(spark, data_dir, "demand_orders"))


ORDER_FOLLOWUP_REPORT_SQL = """
with latest as (
  select *, coalesce(promiseddate, requestdate) as due from demand_lines
  qualify row_number() over (partition by order_id, line order by modified_date desc nulls last, order_type desc nulls last,
    order_type_controlset desc nulls last, part_name desc nulls last, part_site desc nulls last, quantity desc nulls last,
    status desc nulls last, u_actual_ship_date desc nulls last, promiseddate desc nulls last, requestdate desc nulls last) = 1),
headers as (select distinct id, type, type_controlset, customer_id, u_salesorderuserstatus from demand_orders)
select order_id, line, part_name, part_site, quantity, due,
       ((epoch_us(timestamptz '2025-10-01 00:00:00+00') - epoch_us(due)) // 86400000000)::int as days_overdue, customer_id, u_salesorderuserstatus
from latest left join headers on order_id = id and order_type = type and order_type_controlset = type_controlset
where u_actual_ship_date is null and coalesce(lower(trim(status)), '') not in ('historical', 'shipment')
  and due < timestamptz '2025-10-01 00:00:00+00'
"""


def sales_order_report_of(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order with the number, items, quantity and promised times of its current lines.

    Lines are added up by order before they meet the headers; an order without lines stays.
    """
    latest = latest_line_versions_of(lines.select(*LINE_KEY, "modified_date", "order_type", "order_type_controlset", "part_name", "quantity", "promiseddate"))
    by_order = latest.groupBy("order_id", "order_type", "order_type_controlset").agg(
        F.count("*").alias("lines"), F.count_distinct("part_name").alias("items"), F.sum("quantity").alias("quantity"),
        F.min("promiseddate").alias("first_promised"), F.max("promiseddate").alias("last_promised"),
    )
    headers = order_headers(orders)
    return headers.join(by_order, of_header(by_order, headers), "left").select(
        *headers.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "items")], "quantity", "first_promised", "last_promised"
    )


def sales_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales order with its customer, status and current lines."""
    return sales_order_report_of(load(spark, data_dir, "demand_orders"), load(spark, data_dir, "demand_lines"))


SALES_ORDER_REPORT_SQL = """
with latest as (
  select * from demand_lines
  qualify row_number() over (partition by order_id, line order by modified_date desc nulls last, order_type desc nulls last,
    order_type_controlset desc nulls last, part_name desc nulls last, quantity desc nulls last, promiseddate desc nulls last) = 1)
select id, type, type_controlset, customer_id, u_salesorderuserstatus, count(line) as lines, count(distinct part_name) as items,
       sum(quantity) as quantity, min(promiseddate) as first_promised, max(promiseddate) as last_promised
from (select distinct id, type, type_controlset, customer_id, u_salesorderuserstatus from demand_orders)
left join latest on order_id = id and order_type = type and order_type_controlset = type_controlset
group by all
"""


def certain_line_versions_of(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each line's latest version, without lines that have several different latest ones.

    Rows are compared by a 64-bit hash of their values and of which of them are null,
    so only the wanted columns are shuffled.  Two different rows of one line and time
    pass as equal once in 10^19 cases.
    """
    digest = F.xxhash64(*lines.columns, *[F.col(c).isNull() for c in lines.columns])
    age = F.coalesce(-F.unix_micros("modified_date"), F.lit(2**63 - 1))
    marked = lines.select(*LINE_KEY, age.alias("age"), digest.alias("digest"), *columns)
    latest = marked.groupBy(*LINE_KEY).agg(F.min(F.struct("age", "digest", *columns)).alias("row"), F.max(F.struct(-F.col("age"), "digest")).alias("other"))
    return latest.where("row.digest = other.digest").select(*LINE_KEY, *[f"row.{c}" for c in columns])


def backlog_by_month_of(lines: DataFrame, until: dt.date = BACKLOG_UNTIL) -> DataFrame:
    """Quantity open, booked and shipped by site and UTC month, up to the month of ``until``.

    A line enters the backlog when it is booked and leaves it when it is shipped, never
    before it was booked.  Lines that are done but have no ship date are left out, as it
    isn't known when they left.  Movements are added up by month first: the running sums
    see one row for each month of a site.
    """
    known = certain_line_versions_of(lines, ["part_site", "quantity", "status", "u_booked_date", "u_actual_ship_date"])
    counted = known.where(F.col("u_booked_date").isNotNull() & (F.col("u_actual_ship_date").isNotNull() | ~is_done()))
    quantity, none = F.coalesce("quantity", F.lit(0.0)), F.lit(0.0)
    left = F.when(F.col("u_actual_ship_date").isNotNull(), F.greatest("u_actual_ship_date", "u_booked_date"))
    booking = F.struct(F.col("u_booked_date").alias("at"), quantity.alias("booked"), none.alias("shipped"), F.lit(1).alias("lines"))
    shipment = F.struct(left.alias("at"), none.alias("booked"), quantity.alias("shipped"), F.lit(-1).alias("lines"))
    moves = counted.select("part_site", F.inline(F.array(booking, shipment))).withColumn("month", F.trunc(utc_day("at"), "month"))
    by_month = moves.where(F.col("month") <= F.lit(until)).groupBy("part_site", "month").agg(*[F.sum(c).alias(c) for c in ("booked", "shipped", "lines")])

    by_site = by_month.groupBy("part_site").agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", F.struct("booked", "shipped", "lines")))).alias("moves"))
    months = by_site.select("part_site", "moves", F.explode(F.sequence("first", F.lit(until), F.make_ym_interval(F.lit(0), F.lit(1)))).alias("month"))
    move = F.try_element_at("moves", F.col("month"))
    filled = months.select("part_site", "month", *[F.coalesce(move[c], F.lit(0)).alias(c) for c in ("booked", "shipped", "lines")])
    so_far = Window.partitionBy("part_site").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closed = filled.withColumn("closing", F.sum(F.col("booked") - F.col("shipped")).over(so_far)).withColumn("open_lines", F.sum("lines").over(so_far))
    opening = F.coalesce(F.lag("closing").over(Window.partitionBy("part_site").orderBy("month")), none)
    return closed.select("part_site", F.date_format("month", "yyyy-MM").alias("month"), opening.alias("opening"), "booked", "shipped", "closing", "open_lines")


def backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the order backlog of each site grew or shrank month by month."""
    return backlog_by_month_of(load(spark, data_dir, "demand_lines"))


BACKLOG_BY_MONTH_SQL = """
with latest as (
  select * from (select distinct * from demand_lines)
  qualify rank() over (partition by order_id, line order by modified_date desc nulls last) = 1),
certain as (select * from latest qualify count(*) over (partition by order_id, line) = 1),
counted as (
  select part_site, coalesce(quantity, 0) as quantity, u_booked_date as entered, case when u_actual_ship_date is not null then greatest(u_actual_ship_date, u_booked_date) end as gone
  from certain
  where u_booked_date is not null and (u_actual_ship_date is not null or coalesce(lower(trim(status)), '') not in ('historical', 'shipment'))),
moves as (
  select part_site, date_trunc('month', timezone('UTC', entered))::date as month, quantity as booked, 0 as shipped, 1 as lines from counted
  union all
  select part_site, date_trunc('month', timezone('UTC', gone))::date, 0, quantity, -1 from counted where gone is not null),
months as (
  select part_site, unnest(generate_series(min(month), date '2025-12-01', interval 1 month))::date as month, 0 as booked, 0 as shipped, 0 as lines
  from moves group by 1),
filled as (
  select part_site, month, sum(booked)::double as booked, sum(shipped)::double as shipped, sum(lines) as lines
  from (select * from moves where month <= date '2025-12-01' union all select * from months) group by 1, 2)
select part_site, strftime(month, '%Y-%m') as month, coalesce(sum(booked - shipped) over (w rows between unbounded preceding and 1 preceding), 0) as opening,
       booked, shipped, sum(booked - shipped) over w as closing, (sum(lines) over w)::bigint as open_lines
from filled window w as (partition by part_site order by month)
"""
