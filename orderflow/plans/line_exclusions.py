"""Why order lines never reach order linking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators.relational import mark_matches
from orderflow.plans.linking import eligible_items, line_qualifies
from orderflow.session import load_many

ORDER_KEY = {"order_id": "id", "order_type": "type", "order_type_controlset": "type_controlset"}
PART_KEY = {"part_name": "name", "part_site": "site"}


def excluded_order_lines_of(lines: DataFrame, orders: DataFrame, parts: DataFrame, refs: DataFrame, codes: DataFrame, versions: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Each demand line that linking leaves out, with the first reason that applies.

    Master data is missing in the order in which linking looks for it, then the order
    header; a line for which all is there fails a rule.  Each table is reduced to its distinct
    keys before it meets the lines, so that these never multiply.
    """
    item = {"part_name": "sales_item_id"}
    eligible = eligible_items(versions, hierarchy, parts, refs).withColumnRenamed("_site", "site")
    billable = codes.where("code_list = 'schedule_line_category'").select("value", F.lower("type").like("billable%").alias("billable"))
    marked = mark_matches(lines, versions, item, "_version")
    marked = mark_matches(marked, versions.join(hierarchy, "net_element_version_id", "left_semi"), item, "_hierarchy")
    marked = mark_matches(marked, parts, PART_KEY, "_part")
    marked = mark_matches(marked, parts.join(refs, parts.referencepart == refs.value, "left_semi"), PART_KEY, "_reference")
    marked = mark_matches(marked, orders, ORDER_KEY, "_order")
    marked = mark_matches(marked, eligible, {"part_name": "sales_item_id", "part_site": "site"}, "_eligible")
    marked = mark_matches(marked, eligible.where("u_isrlii"), {"part_name": "sales_item_id", "part_site": "site"}, "_flagged")
    marked = mark_matches(marked, billable.where("not billable"), {"u_schedulelinecategory": "value"}, "_not_billable")
    linked = F.col("_order") & F.col("_eligible") & line_qualifies() & (F.col("_not_billable") | F.col("_flagged"))
    reason = (
        F.when(~F.col("_version"), "no version")
        .when(~F.col("_hierarchy"), "no hierarchy")
        .when(~F.col("_part"), "no part")
        .when(~F.col("_reference"), "no reference part")
        .when(~F.col("_order"), "no order")
        .otherwise("not eligible")
    )
    return marked.where(~F.coalesce(linked, F.lit(False))).select("order_id", "line", "modified_date", "part_name", "part_site", reason.alias("reason"))


def excluded_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand lines that order linking leaves out, and why, so that master data can be mended."""
    names = ("demand_lines", "demand_orders", "plan_parts", "reference_parts", "code_values", "salesitem_versions", "product_hierarchy")
    return excluded_order_lines_of(*load_many(spark, data_dir, *names))


EXCLUDED_ORDER_LINES_REASONS_SQL = """
select order_id, line, modified_date, part_name, part_site,
  case when part_name is null or not exists (select 1 from salesitem_versions v where v.sales_item_id = d.part_name) then 'no version'
       when not exists (select 1 from salesitem_versions v join product_hierarchy using (net_element_version_id) where v.sales_item_id = d.part_name) then 'no hierarchy'
       when not exists (select 1 from plan_parts p where p.name = d.part_name and p.site = d.part_site) then 'no part'
       when not exists (select 1 from plan_parts p join reference_parts r on r.value = p.referencepart where p.name = d.part_name and p.site = d.part_site) then 'no reference part'
       when not exists (select 1 from demand_orders o where o.id = d.order_id and o.type = d.order_type and o.type_controlset = d.order_type_controlset) then 'no order'
       else 'not eligible' end as reason
from demand_lines d
"""
