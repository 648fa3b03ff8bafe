"""Sales items: one master of all that is known about them, names to repair, and items that sell together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import load, load_many, written


def product_master_of(versions: DataFrame, hierarchy: DataFrame, parts: DataFrame, aliases: DataFrame, bom: DataFrame) -> DataFrame:
    """One row per sales item of the versions or the part master, with sorted lists of what belongs to it.

    All facts about items are stacked and grouped once.
    """
    units = versions.join(hierarchy, "net_element_version_id")
    sources = {
        "business_units": units.select("sales_item_id", F.col("business_unit_id").alias("value")),
        "sites": parts.select(F.col("name").alias("sales_item_id"), F.col("site").alias("value")),
        "types": parts.select(F.col("name").alias("sales_item_id"), F.col("type").alias("value")),
        "aliases": aliases.select("sales_item_id", F.col("itemaliasid").alias("value")),
        "planning_items": bom.select(F.col("sli").alias("sales_item_id"), F.col("pli").alias("value")),
    }
    items = versions.select("sales_item_id").unionByName(parts.select(F.col("name").alias("sales_item_id"))).withColumn("value", F.lit(None).cast("string"))
    facts = reduce(DataFrame.unionByName, [df.withColumn("list", F.lit(name)) for name, df in {"item": items, **sources}.items()])
    lists = [F.sort_array(F.collect_set(F.when(F.col("list") == name, F.col("value")))).alias(name) for name in sources]
    by_item = facts.where("sales_item_id is not null").groupBy("sales_item_id").agg(F.max(F.col("list") == "item").alias("known"), *lists)
    return by_item.where("known").drop("known")


def product_master_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product master for other systems."""
    return product_master_of(*load_many(spark, data_dir, "salesitem_versions", "product_hierarchy", "plan_parts", "item_aliases", "plan_bom"))


PRODUCT_MASTER_EXPORT_SQL = """
with items as (select sales_item_id from salesitem_versions union select name from plan_parts)
select sales_item_id,
  coalesce((select list(distinct business_unit_id order by business_unit_id) from salesitem_versions v join product_hierarchy using (net_element_version_id)
            where v.sales_item_id = i.sales_item_id and business_unit_id is not null), []) as business_units,
  coalesce((select list(distinct site order by site) from plan_parts where name = sales_item_id and site is not null), []) as sites,
  coalesce((select list(distinct type order by type) from plan_parts where name = sales_item_id and type is not null), []) as types,
  coalesce((select list(distinct itemaliasid order by itemaliasid) from item_aliases a where a.sales_item_id = i.sales_item_id and itemaliasid is not null), []) as aliases,
  coalesce((select list(distinct pli order by pli) from plan_bom where sli = sales_item_id and pli is not null), []) as planning_items
from items i
"""


def _plain_name(name: str) -> Column:
    return F.lower(F.btrim(F.col(name), F.lit(" \t")))


def part_name_repairs_of(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Part names of lines that the part master lacks, and the one master name they stand for.

    A master name is a candidate if it differs only by case or by spaces and tabs around
    it.  With several candidates ``repaired_name`` is null: nothing is guessed.
    """
    masters = parts.select(F.col("name").alias("part_name")).distinct()
    unknown = lines.where("part_name is not null").groupBy("part_name").agg(F.count("*").alias("lines")).join(masters, "part_name", "left_anti")
    by_plain = masters.groupBy(_plain_name("part_name").alias("plain")).agg(F.count("part_name").cast("int").alias("found"), F.min("part_name").alias("master_name"))
    return unknown.withColumn("plain", _plain_name("part_name")).join(by_plain, "plain", "left").select(
        "part_name", F.when(F.col("found") == 1, F.col("master_name")).alias("repaired_name"), F.coalesce("found", F.lit(0)).alias("candidates"), "lines"
    )


def with_repaired_names(lines: DataFrame, repairs: DataFrame) -> DataFrame:
    """All lines, with the repaired part name where there is one."""
    names = repairs.where("repaired_name is not null").select(F.col("part_name").alias("_wrong"), F.col("repaired_name").alias("_right"))
    columns = [F.coalesce("_right", c).alias(c) if c == "part_name" else F.col(c) for c in lines.columns]
    return lines.join(names, F.col("part_name") == F.col("_wrong"), "left").select(*columns)


def part_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repairs of part names; the demand lines are written with them as the table's next version."""
    lines = load(spark, data_dir, "demand_lines")
    repairs = written(part_name_repairs_of(lines, load(spark, data_dir, "plan_parts")), "part-name-repairs")
    written(with_repaired_names(lines, repairs), "demand_lines")
    return repairs


PART_NAME_REPAIRS_SQL = r"""
with masters as (select distinct name, lower(trim(name, e' \t')) as plain from plan_parts)
select part_name, case when count(distinct name) = 1 then min(name) end as repaired_name, count(distinct name)::int as candidates, any_value(lines) as lines
from (select part_name, count(*) as lines from demand_lines where part_name is not null and part_name not in (select name from plan_parts where name is not null) group by 1)
left join masters on plain = lower(trim(part_name, e' \t'))
group by part_name
"""


def pairs_within(df: DataFrame, group: str, item: str) -> DataFrame:
    """(group, ``item_a``, ``item_b``) for any two different items of a group, the smaller one first."""
    members = df.select(F.col(group).alias("group"), F.col(item).alias("item")).dropna().distinct()
    return members.withColumnRenamed("item", "item_a").join(members.withColumnRenamed("item", "item_b"), "group").where("item_a < item_b")


def items_ordered_together_of(lines: DataFrame, bom: DataFrame) -> DataFrame:
    """Pairs of items that some order has both of, and how much oftener than by chance that happens.

    Only items of one order meet, and an order has few; the pairs are counted before
    they are shuffled.
    """
    together = pairs_within(lines, "order_id", "part_name").groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together"))
    orders = lines.where("part_name is not null").groupBy("part_name").agg(F.count_distinct("order_id").alias("orders"))
    billed = pairs_within(bom, "pli", "sli").select("item_a", "item_b").distinct().withColumn("billed", F.lit(True))
    counted = together.join(orders.toDF("item_a", "orders_a"), "item_a").join(orders.toDF("item_b", "orders_b"), "item_b").join(billed, ["item_a", "item_b"], "left")
    all_orders = lines.select(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"), F.coalesce("billed", F.lit(False)).alias("in_one_bill"))


def items_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales items that customers order together, to propose new planning items."""
    return items_ordered_together_of(load(spark, data_dir, "demand_lines"), load(spark, data_dir, "plan_bom"))


ITEMS_ORDERED_TOGETHER_SQL = """
with baskets as (select distinct order_id, part_name from demand_lines where part_name is not null),
orders_of as (select part_name, count(*) as n from baskets group by 1),
pairs as (
  select a.part_name as item_a, b.part_name as item_b, count(*) as n from baskets a join baskets b using (order_id) where a.part_name < b.part_name group by 1, 2)
select item_a, item_b, pairs.n as orders_together, a.n as orders_a, b.n as orders_b,
       pairs.n * (select count(distinct order_id) from demand_lines) / (a.n * b.n) as lift,
       exists (select 1 from plan_bom x join plan_bom y using (pli) where x.sli = item_a and y.sli = item_b) as in_one_bill
from pairs join orders_of a on a.part_name = item_a join orders_of b on b.part_name = item_b
"""
