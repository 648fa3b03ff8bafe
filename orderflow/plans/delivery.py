"""Delivery performance of sites and forecasts of what will be shipped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.dates import parse_us_date, utc_day
from orderflow.operators.aggregates import percentiles_by_count
from orderflow.plans.table_versions import latest_line_versions_of
from orderflow.session import load

#: Shipments from this day on aren't part of a whole month yet.
FORECAST_FROM = dt.date(2026, 1, 1)
FORECAST_MONTHS = 3


def on_time_delivery_of(lines: DataFrame) -> DataFrame:
    """How late the lines of each site and promised month were shipped, by UTC calendar days.

    Only the latest version of a line counts, and only if it was promised and
    shipped.  Lines are first counted by days late: however many a site has, few rows
    of it are left to order.
    """
    latest = latest_line_versions_of(lines.select("order_id", "line", "modified_date", "part_site", "promiseddate", "u_actual_ship_date"))
    promised, shipped = utc_day("promiseddate"), utc_day("u_actual_ship_date")
    late = latest.select("part_site", F.date_format(promised, "yyyy-MM").alias("month"), F.datediff(shipped, promised).alias("days_late")).where("days_late is not null")
    on_time = F.sum(F.when(F.col("days_late") <= 0, F.col("n")).otherwise(0)) / F.sum("n")
    return percentiles_by_count(late, ["part_site", "month"], "days_late", {"median_days_late": (1, 2), "p90_days_late": (9, 10)}, F.sum("n").alias("lines"), on_time.alias("on_time")).select(
        "part_site", "month", "lines", "on_time", "median_days_late", "p90_days_late"
    )


def on_time_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of order lines shipped by the promised day, and typical delays, per site and month."""
    return on_time_delivery_of(load(spark, data_dir, "demand_lines"))


ON_TIME_DELIVERY_SQL = """
with latest as (
  select * from demand_lines
  qualify row_number() over (partition by order_id, line order by modified_date desc nulls last, part_site desc nulls last,
                             promiseddate desc nulls last, u_actual_ship_date desc nulls last) = 1),
late as (
  select part_site, strftime(timezone('UTC', promiseddate), '%Y-%m') as month,
         datediff('day', timezone('UTC', promiseddate)::date, timezone('UTC', u_actual_ship_date)::date) as days
  from latest where promiseddate is not null and u_actual_ship_date is not null)
select part_site, month, count(*) as lines, avg((days <= 0)::int) as on_time,
       quantile_disc(days, 0.5)::int as median_days_late, quantile_disc(days, 0.9)::int as p90_days_late
from late group by 1, 2
"""


def item_demand_forecast_of(actuals: DataFrame, until: dt.date = FORECAST_FROM) -> DataFrame:
    """Forecast of each item's shipments in the month of ``until``, and how the same forecast did before.

    The forecast is the mean of the ``FORECAST_MONTHS`` months before, and never negative.
    Months without shipments between an item's first one and ``until`` count as 0.
    Items are summed by month first; what follows sees one row for each of their months.
    """
    day = parse_us_date("date")
    dated = actuals.select(F.col("header_partcustomer_part_name").alias("item"), F.trunc(day, "month").alias("month"), F.coalesce("quantity", F.lit(0.0)).alias("quantity"))
    by_month = dated.where(F.col("item").isNotNull() & (day < F.lit(until))).groupBy("item", "month").agg(F.sum("quantity").alias("demand"))
    by_item = by_month.groupBy("item").agg(F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "demand"))).alias("demand"))
    months = by_item.select("item", "demand", F.posexplode(F.sequence("first", F.lit(until), F.make_ym_interval(F.lit(0), F.lit(1)))).alias("number", "month"))
    series = months.select("item", "number", F.when(F.col("month") < F.lit(until), F.coalesce(F.try_element_at("demand", F.col("month")), F.lit(0.0))).alias("demand"))
    before = Window.partitionBy("item").orderBy("number").rowsBetween(-FORECAST_MONTHS, -1)
    forecasts = series.withColumn("forecast", F.greatest(F.avg("demand").over(before), F.lit(0.0)))
    error = F.when(F.col("number") >= FORECAST_MONTHS, F.abs(F.col("demand") - F.col("forecast")))
    items = forecasts.groupBy("item").agg(F.max("number").alias("months"), F.max_by("forecast", "number").alias("forecast"), F.avg(error).alias("mean_abs_error"))
    of_family = F.sum("forecast").over(Window.partitionBy("family"))
    return items.withColumn("family", F.substring("item", 1, 2)).select(
        "item", "family", "months", "forecast", F.when(of_family != 0, F.col("forecast") / of_family).alias("family_share"), "mean_abs_error"
    )


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's shipments of each sales item, forecast from its monthly history."""
    return item_demand_forecast_of(load(spark, data_dir, "demand_actuals"))


ITEM_DEMAND_FORECAST_SQL = r"""
with days as (
  select header_partcustomer_part_name as item, quantity,
         case when regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') then try_strptime(date, '%m/%d/%Y')::date end as day
  from demand_actuals),
monthly as (
  select item, date_trunc('month', day)::date as month, coalesce(sum(quantity), 0) as demand
  from days where item is not null and day < date '2026-01-01' group by 1, 2),
months as (
  select item, unnest(generate_series(min(month), date '2026-01-01', interval 1 month))::date as month from monthly group by 1),
series as (
  select months.item, month, case when month < date '2026-01-01' then coalesce(demand, 0) end as demand,
         row_number() over (partition by months.item order by month) as number
  from months left join monthly using (item, month)),
forecasts as (
  select *, greatest(avg(demand) over (partition by item order by number rows between 3 preceding and 1 preceding), 0) as forecast from series),
items as (
  select item, item[1:2] as family, (count(*) - 1)::int as months, arg_max(forecast, number) as forecast,
         avg(abs(demand - forecast)) filter (number > 3) as mean_abs_error
  from forecasts group by 1)
select item, family, months, forecast, forecast / nullif(sum(forecast) over (partition by family), 0) as family_share, mean_abs_error from items
"""
