"""Per-row column work on demand lines, actuals and parts.

All of it is narrow: built-in column expressions inside one scan, no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions import dates, text
from orderflow.session import load

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LOADER_USER = "loader"
LOAD_AS_OF = dt.datetime(2026, 1, 31, 6, 0, 0, tzinfo=dt.timezone.utc)


def stamp_loaded_lines(spark: SparkSession, data_dir: str, user: str = LOADER_USER, as_of: dt.datetime = LOAD_AS_OF) -> DataFrame:
    """Stamp lines with the loading user, the UTC load date and the load instant."""
    lines = load(spark, data_dir, "demand_lines")
    return lines.select(
        "order_id",
        "line",
        F.lit(user).alias("created_user"),
        F.lit(as_of.astimezone(dt.timezone.utc).date()).alias("load_date"),
        F.lit(as_of).cast("timestamp").alias("load_ts"),
    )


STAMP_LOADED_LINES_SQL = """
select order_id, line, 'loader' as created_user, date '2026-01-31' as load_date,
       timestamptz '2026-01-31 06:00:00+00' as load_ts
from demand_lines
"""


def whole_number(c: str, type_name: str):
    """Integer text (surrounding spaces and leading zeros allowed) as a number; else null."""
    v = F.col(c)
    return F.when(F.trim(v).rlike(r"^[+-]?[0-9]+$"), F.trim(v).try_cast(type_name))


def cast_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-order fields as integers and quantity truncated to int, bad values null instead of failing."""
    lines = load(spark, data_dir, "demand_lines")
    q = F.col("quantity")
    return lines.select(
        "order_id",
        "line",
        whole_number("u_po_line", "int").alias("po_line"),
        whole_number("u_ponumber", "bigint").alias("po_number"),
        F.when((q > INT_MIN - 1.0) & (q < INT_MAX + 1.0), q.cast("int")).alias("qty_int"),
    )


CAST_LINE_FIELDS_SQL = """
select order_id, line,
  case when regexp_full_match(trim(u_po_line), '[+-]?[0-9]+') then try_cast(trim(u_po_line) as integer) end as po_line,
  case when regexp_full_match(trim(u_ponumber), '[+-]?[0-9]+') then try_cast(trim(u_ponumber) as bigint) end as po_number,
  case when quantity > -2147483649.0 and quantity < 2147483648.0 then cast(trunc(quantity) as integer) end as qty_int
from demand_lines
"""


def clean_line_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with no quantity, original quantity or status; fill the rest and fix the status spelling."""
    lines = load(spark, data_dir, "demand_lines").select("order_id", "line", "modified_date", "quantity", "u_orig_quantity", "status")
    kept = lines.na.drop(how="all", subset=["quantity", "u_orig_quantity", "status"])
    filled = kept.na.fill({"quantity": 0.0, "u_orig_quantity": 0.0, "status": "UNKNOWN"})
    return filled.na.replace({"Historical": "historical"}, subset=["status"])


CLEAN_LINE_NULLS_SQL = """
select order_id, line, modified_date, coalesce(quantity, 0) as quantity, coalesce(u_orig_quantity, 0) as u_orig_quantity,
  case when status is null then 'UNKNOWN' when status = 'Historical' then 'historical' else status end as status
from demand_lines
where not (quantity is null and u_orig_quantity is null and status is null)
"""


def quantity_band(q):
    """Quantity band: none, return, small, medium or large."""
    return (
        F.when(q.isNull(), "none")
        .when(q < 0, "return")
        .when(q < 10, "small")
        .when(q <= 100, "medium")
        .otherwise("large")
    )


def shipped_line_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped lines outside stock transfers, with a quantity band, for shipment reviews."""
    lines = load(spark, data_dir, "demand_lines")
    shipped = F.lower(F.trim("status")).isin("historical", "shipment")
    transfer = F.lower("order_type").startswith("sto")
    return lines.where(shipped & ~transfer).select(
        "order_id", "line", "modified_date", "status", "quantity", quantity_band(F.col("quantity")).alias("band")
    )


SHIPPED_LINE_FLAGS_SQL = """
select order_id, line, modified_date, status, quantity,
  case when quantity is null then 'none' when quantity < 0 then 'return' when quantity < 10 then 'small'
       when quantity <= 100 then 'medium' else 'large' end as band
from demand_lines
where lower(trim(status)) in ('historical', 'shipment') and not starts_with(lower(order_type), 'sto')
"""


def line_quantity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, a map from line to summed quantity, and the value at line '10'."""
    lines = load(spark, data_dir, "demand_lines")
    per_line = lines.groupBy("order_id", "line").agg(F.sum("quantity").alias("q"))
    entries = F.collect_list(F.when(F.col("line").isNotNull(), F.struct(F.col("line"), F.col("q"))))
    per_order = per_line.groupBy("order_id").agg(F.map_from_entries(entries).alias("qty_by_line"))
    return per_order.withColumn("qty_line_10", F.try_element_at("qty_by_line", F.lit("10")))


LINE_QUANTITY_MAP_SQL = """
with pl as (select order_id, line, sum(quantity) as q from demand_lines group by 1, 2),
m as (select order_id,
             coalesce(map_from_entries(list(struct_pack(k := line, v := q)) filter (where line is not null)), map()) as qty_by_line
      from pl group by order_id)
select order_id, qty_by_line, qty_by_line['10'] as qty_line_10 from m
"""


def line_quantity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entries of each order's quantity map as rows, for readers that take flat tables only."""
    return line_quantity_map(spark, data_dir).select("order_id", F.explode("qty_by_line").alias("line", "quantity"))


LINE_QUANTITY_ROWS_SQL = """
select order_id, line, sum(quantity) as quantity from demand_lines where line is not null group by 1, 2
"""


def normalize_order_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned status and order type, zero-padded line, title-cased and transliterated part names."""
    lines = load(spark, data_dir, "demand_lines")
    return lines.select(
        "order_id",
        "line",
        "modified_date",
        F.upper(F.trim("status")).alias("status_clean"),
        F.lower(F.trim("order_type")).alias("order_type_clean"),
        F.lpad("line", 6, "0").alias("line_padded"),
        F.initcap("part_name").alias("part_title"),
        F.translate("part_name", "AEIO", "4310").alias("part_code"),
    )


NORMALIZE_ORDER_CODES_SQL = """
select order_id, line, modified_date, upper(trim(status)) as status_clean, lower(trim(order_type)) as order_type_clean,
  lpad(line, 6, '0') as line_padded,
  array_to_string(list_transform(string_split(part_name, ' '),
      lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') as part_title,
  translate(part_name, 'AEIO', '4310') as part_code
from demand_lines
"""


def color_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour words in part names: masked text, first match and one flag per colour."""
    parts = load(spark, data_dir, "part")
    flags = text.keyword_flags("p_name", text.SIMPLE_COLORS)
    return parts.select(
        "p_partkey",
        text.mask_keywords("p_name", text.SIMPLE_COLORS, "COLOR").alias("masked"),
        text.first_keyword("p_name", text.SIMPLE_COLORS).alias("first_color"),
        *[c.alias(n) for n, c in flags.items()],
        (flags["is_black"] | flags["is_white"]).alias("has_simple_color"),
    )


COLOR_KEYWORDS_SQL = """
select p_partkey,
  regexp_replace(p_name, '(black|white|red|green|blue)', 'COLOR', 'gi') as masked,
  regexp_extract(p_name, '(?i)(black|white|red|green|blue)', 1) as first_color,
  contains(lower(p_name), 'black') as is_black, contains(lower(p_name), 'white') as is_white,
  contains(lower(p_name), 'red') as is_red, contains(lower(p_name), 'green') as is_green,
  contains(lower(p_name), 'blue') as is_blue,
  contains(lower(p_name), 'black') or contains(lower(p_name), 'white') as has_simple_color
from part
"""


def parse_actual_ship_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text ship dates of actuals as dates and epoch seconds; anything but month/day/year is null."""
    acts = load(spark, data_dir, "demand_actuals")
    day = dates.parse_us_date("date")
    return acts.select("u_order", "u_line", "date", day.alias("ship_date"), dates.date_epoch_seconds(day).alias("ship_epoch"))


PARSE_ACTUAL_SHIP_DATES_SQL = """
select u_order, u_line, date, d as ship_date, epoch(d::timestamp)::bigint as ship_epoch
from (select *, case when regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     then try_strptime(date, '%m/%d/%Y')::date end as d from demand_actuals)
"""


def order_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each line in UTC: booking day text, shifted request days, day gap, year, ISO week."""
    lines = load(spark, data_dir, "demand_lines")
    booked = dates.utc_day("u_booked_date")
    req = dates.utc_day("requestdate")
    return lines.select(
        "order_id",
        "line",
        "modified_date",
        F.date_format(booked, "yyyy-MM-dd").alias("booked_text"),
        F.date_add(req, 7).alias("request_plus_7"),
        F.add_months(req, -1).alias("request_minus_1m"),
        F.datediff(req, booked).alias("days_to_request"),
        F.year(booked).alias("booked_year"),
        F.weekofyear(booked).alias("booked_week"),
    )


ORDER_DATE_FEATURES_SQL = """
select order_id, line, modified_date,
  strftime(timezone('UTC', u_booked_date)::date, '%Y-%m-%d') as booked_text,
  timezone('UTC', requestdate)::date + 7 as request_plus_7,
  (timezone('UTC', requestdate)::date - interval 1 month)::date as request_minus_1m,
  (timezone('UTC', requestdate)::date - timezone('UTC', u_booked_date)::date)::integer as days_to_request,
  year(timezone('UTC', u_booked_date)::date)::integer as booked_year,
  weekofyear(timezone('UTC', u_booked_date)::date)::integer as booked_week
from demand_lines
"""

RECENT_AS_OF = dt.date(2025, 12, 31)


def recent_demand_lines(spark: SparkSession, data_dir: str, as_of: dt.date = RECENT_AS_OF, days: int = 30, months: int = 2) -> DataFrame:
    """Lines booked in the last 30 days or since the first of the month two months back."""
    lines = load(spark, data_dir, "demand_lines")
    booked = dates.utc_day("u_booked_date")
    flagged = lines.select(
        "order_id",
        "line",
        "modified_date",
        "u_booked_date",
        dates.in_last_days(booked, as_of, days).alias("in_last_30_days"),
        dates.since_month_start(booked, as_of, months).alias("since_month_start"),
    )
    return flagged.where(F.col("in_last_30_days") | F.col("since_month_start"))


RECENT_DEMAND_LINES_SQL = """
select order_id, line, modified_date, u_booked_date,
  timezone('UTC', u_booked_date)::date >= date '2025-12-01' as in_last_30_days,
  timezone('UTC', u_booked_date)::date >= date '2025-10-01' as since_month_start
from demand_lines
where timezone('UTC', u_booked_date)::date >= date '2025-10-01'
"""

SHIP_ZONE = "Asia/Kolkata"


def local_ship_times(spark: SparkSession, data_dir: str, zone: str = SHIP_ZONE) -> DataFrame:
    """Actual ship times as India wall-clock text, to the second."""
    lines = load(spark, data_dir, "demand_lines").where(F.col("u_actual_ship_date").isNotNull())
    return lines.select("order_id", "line", "u_actual_ship_date", dates.format_in_zone("u_actual_ship_date", zone).alias("ship_local"))


LOCAL_SHIP_TIMES_SQL = """
select order_id, line, u_actual_ship_date,
  strftime(timezone('Asia/Kolkata', u_actual_ship_date), '%Y-%m-%d %H:%M:%S') as ship_local
from demand_lines where u_actual_ship_date is not null
"""


def workorder_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-order token and suffix, a line reference and joined tags per line."""
    lines = load(spark, data_dir, "demand_lines")
    return lines.select(
        "order_id",
        "line",
        "modified_date",
        text.text_before("u_workorder", "_").alias("token"),
        text.split_get("u_workorder", "_", 1).alias("suffix"),
        F.concat("order_id", F.lit("-"), "line").alias("line_ref"),
        F.concat_ws("|", "order_type", "status", "u_business_unit").alias("tags"),
    )


WORKORDER_TOKENS_SQL = """
select order_id, line, modified_date,
  split_part(u_workorder, '_', 1) as token,
  case when len(string_split(u_workorder, '_')) >= 2 then string_split(u_workorder, '_')[2] end as suffix,
  order_id || '-' || line as line_ref,
  concat_ws('|', order_type, status, u_business_unit) as tags
from demand_lines
"""
