"""What follows from order links: the items that planning items call for, and links kept up to date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import mutations
from orderflow.plans.linking import LinkingRun, run_order_linking
from orderflow.session import in_all_partitions, load, written

#: Linking tables that hold rows of single orders, with the column that names the order.
ORDER_COLUMNS = {"demand_lines": "order_id", "demand_orders": "id", "demand_actuals": "u_order"}


def component_requirements_of(links: DataFrame, bom: DataFrame, sliorders: DataFrame) -> DataFrame:
    """Quantity of each sales item that an order's planning items call for, next to what its lines ask for.

    Bills turn few links into many rows.  Links and lines are dealt out by order first, so these
    rows are made and added up in the same small tasks.  They are shuffled only if the bills are
    too large to be broadcast.
    """
    bill = bom.where("qty_per > 0").select(F.col("pli").alias("pliid"), "sli", "qty_per").distinct()
    linked = in_all_partitions(links.where("pliqty > 0").select("orderid", "pliid", "pliqty"), "orderid")
    required = linked.join(bill, "pliid").select("orderid", "sli", "pliid", (F.col("pliqty") * F.col("qty_per")).alias("required"))
    lines = sliorders.where("order_id is not null and part_name is not null").select(F.col("order_id").alias("orderid"), F.col("part_name").alias("sli"), F.col("quantity").alias("ordered"))
    both = required.unionByName(in_all_partitions(lines, "orderid"), allowMissingColumns=True)
    summed = both.groupBy("orderid", "sli").agg(
        F.sum("required").alias("required"), F.coalesce(F.sum("ordered"), F.lit(0.0)).alias("ordered"), F.sort_array(F.collect_set("pliid")).alias("planning_items")
    )
    return summed.where(F.size("planning_items") > 0)


def component_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales items required by the planning items linked to each order."""
    run = LinkingRun.load(spark, data_dir, keep=LinkingRun.written(spark))
    return component_requirements_of(run.orderspli, load(spark, data_dir, "plan_bom"), run.sliorders)


# Over the written tables ``orderspli`` and ``sliorders``.
COMPONENT_REQUIREMENTS_SQL = """
select orderid, sli, sum(pliqty * qty_per) as required,
       coalesce((select sum(quantity) from sliorders where order_id = orderid and part_name = sli), 0) as ordered, list(distinct pliid order by pliid) as planning_items
from orderspli join (select distinct * from plan_bom where qty_per > 0) on pli = pliid
where pliqty > 0 group by orderid, sli
"""


def refresh_links(tables: dict[str, DataFrame], links: DataFrame, since: dt.datetime, audit_path: str | None = None) -> DataFrame:
    """``links`` as they are once the demand lines modified at or after ``since`` have arrived.

    Only orders with such a line are linked anew, from all of their rows; no order's links
    depend on another order.  Their former links go, also those that nothing replaces.
    ``relinked`` marks the new ones.  The result is written as the next version of the
    table, and the run is added to the audit table.
    """
    lines = tables["demand_lines"]
    changed = written(lines.where(F.col("modified_date") >= F.lit(since)).select(F.col("order_id").alias("orderid")).distinct(), "changed-orders")
    theirs = {name: tables[name].join(changed, F.col(column) == changed.orderid, "left_semi") for name, column in ORDER_COLUMNS.items()}
    run, _ = run_order_linking(lines.sparkSession, tables | theirs, audit_path)
    columns = ["orderid", "pliid", "lineid", "pliqty", "closed_pliqty"]
    kept = mutations.delete_by_key(links.select(*columns), changed, ["orderid"])
    return written(kept.withColumn("relinked", F.lit(False)).unionByName(run.orderspli.select(*columns, F.lit(True).alias("relinked"))), "orderspli")
