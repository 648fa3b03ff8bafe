"""What changed between the versions of order lines, value by value."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, TimestampType

from orderflow.functions.dates import format_in_zone
from orderflow.session import load, written

LINE_KEY = ["order_id", "line"]
VERSION_TIME = "modified_date"


def value_text(value: Column, kind: DataType) -> Column:
    """A value as text: numbers with two decimals, times in UTC, text as stored."""
    if isinstance(kind, DoubleType):
        # a small negative number rounds to zero, which has no sign
        return F.when(value.isNotNull(), F.regexp_replace(F.format_string("%.2f", value), r"^-(0\.00)$", "$1"))
    if isinstance(kind, TimestampType):
        return format_in_zone(value, "UTC", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return value.cast("string")


def version_changes(df: DataFrame, keys: list[str], time: str, keep: Callable[[DataFrame], DataFrame] = lambda found: found) -> tuple[DataFrame, DataFrame]:
    """Changes between successive versions of each key, and the versions of ambiguous keys.

    Exact copies of a version count once.  A change is (keys, ``changed_at``, ``field``,
    ``old_value``, ``new_value``); null equals null.  A key with different versions of
    which two share a time, or one has none, has no certain order: it gives no
    changes, and its distinct versions come back as they are.

    Rows are shuffled once, by key, and compared with the row before.  Both results come from
    one table of what was found; ``keep`` can store it, so that rows aren't compared for each of them.
    """
    fields = [c for c in df.columns if c not in (*keys, time)]
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(F.asc_nulls_first(time), *fields)
    # dealt out first, or the copy of each row in ``_row`` would be shuffled too
    with_last = df.repartition(*keys).withColumn("_row", F.struct(time, *fields)).withColumn("_last", F.lag("_row").over(ordered))
    versions = with_last.where(~F.col("_row").eqNullSafe(F.col("_last")))
    unclear = F.col("_last").isNotNull() & (F.col(f"_last.{time}").isNull() | (F.col(f"_last.{time}") == F.col(time)))
    marked = versions.withColumn("_unclear", F.max(unclear).over(by_key))

    def change(field: str) -> Column:
        old, new, kind = F.col(f"_last.{field}"), F.col(field), df.schema[field].dataType
        values = F.struct(F.lit(field).alias("field"), value_text(old, kind).alias("old_value"), value_text(new, kind).alias("new_value"))
        return F.when(~old.eqNullSafe(new), values)

    changed = F.when(~F.col("_unclear") & F.col("_last").isNotNull(), F.array_compact(F.array(*map(change, fields))))
    version = F.when(F.col("_unclear"), F.struct(*fields))
    found = keep(marked.select(*keys, time, changed.alias("_changes"), version.alias("_version")).where("_changes is not null or _version is not null"))
    changes = found.select(*keys, F.col(time).alias("changed_at"), F.explode("_changes").alias("change")).select(*keys, "changed_at", "change.*")
    return changes, found.where("_version is not null").select(*keys, time, "_version.*").select(df.columns)


def order_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log of demand lines; versions of ambiguous lines are written to a table of their own."""
    changes, ambiguous = version_changes(load(spark, data_dir, "demand_lines"), LINE_KEY, VERSION_TIME, lambda found: written(found, "line-versions"))
    written(ambiguous, "ambiguous-line-versions")
    return changes


_TEXTS = ["order_type", "order_type_controlset", "part_name", "part_site", "status", "u_schedulelinecategory", "u_custorderid", "u_matlgr4", "u_po_line"]
_TEXTS += ["u_ponumber", "u_profit_center", "u_warehouse_source", "u_business_unit", "u_hl_item", "u_userfield_04", "u_userfield_05", "u_workorder"]
_NUMBERS = ["quantity", "u_orig_quantity"]
_TIMES = ["u_actual_ship_date", "u_crd_ship", "confirmbydate", "promiseddate", "requestdate", "u_acd_mad", "u_crd_mad", "u_booked_date"]
ORDER_LINE_CHANGES_SQL = f"""
with versions as (select distinct * from demand_lines),
clear as (
  select order_id, line from versions group by 1, 2
  having count(*) > 1 and count(distinct modified_date) = count(*)),
texts as (
  select order_id, line, modified_date, {', '.join(_TEXTS)},
         {', '.join(f"regexp_replace(printf('%.2f', {c}), '^-(0.00)$', '0.00') as {c}" for c in _NUMBERS)},
         {', '.join(f"strftime(timezone('UTC', {c}), '%Y-%m-%dT%H:%M:%SZ') as {c}" for c in _TIMES)}
  from versions semi join clear using (order_id, line)),
fields as (select * from texts unpivot include nulls (new_value for field in ({', '.join(_TEXTS + _NUMBERS + _TIMES)}))),
pairs as (
  select *, lag(new_value) over w as old_value, row_number() over w as version from fields
  window w as (partition by order_id, line, field order by modified_date))
select order_id, line, modified_date as changed_at, field, old_value, new_value from pairs
where version > 1 and old_value is distinct from new_value
"""
