"""Order-linking pipeline for demand planning.

Order lines (current demand plus historical shipments) are linked to
planning items (PLIs) through item aliases and linking rules, and each
linked order receives PLI quantities.  Where several PLIs of an order compete
for one sales item, quantity is allocated in PLI rank order.

Stages and the tables they write:

==========================  ==========================
stage                        table
==========================  ==========================
current + historical lines   ``sliorders`` (keyed by order, line)
alias table                  ``itemalias_final``
line/rule staging            ``plilinking_stage``
order to PLI links           ``orderspli`` (lineid, orderid, pliid)
allocation rows              ``orderspli_allocation`` (orderid, pliid, itemid)
==========================  ==========================

The linking rules table carries ``(pli, itemid, qty_per, priority)``.  The
link, allocation, rank and purge stages follow the rules stated in each
function's docstring; those rules are this library's definition of the
steps, fixed by the names, schemas and outputs of the planning tables.

Scale notes: demand lines are the only large input with a hot sales item
(about a tenth of all rows).  Every join of lines against a master table is
an equi-join on the item, and the masters are pre-joined into one small
eligibility table first, so Spark broadcasts it when its runtime size is
under the broadcast threshold and otherwise the skew-join rule of adaptive
execution splits the hot partition.  All per-order windows partition by
order, whose size is bounded by the lines of one order.  Links, allocation
rows and competing PLIs outnumber the lines by far; they are made from one row
per order and the PLIs of its set of items, not from the staging table.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field
from functools import cached_property
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions import dates, text
from orderflow.operators import mutations
from orderflow.operators.quality import StageAudit
from orderflow.session import in_all_partitions, load, run_dir, shared_dir, written

LINKING_TABLES = [
    "demand_lines",
    "demand_orders",
    "plan_parts",
    "reference_parts",
    "code_values",
    "salesitem_versions",
    "product_hierarchy",
    "demand_actuals",
    "demand_headers",
    "item_aliases",
    "linking_rules",
]

ELIGIBLE_UNIT = "APPLICATION"
# Order types that take part in linking (LIKE patterns on lower-cased text).
LINKED_ORDER_TYPES = ["cso%", "rli", "shipment%", "lent%", "iso%"]
# Raw status values that also qualify; compared literally (the % is not a wildcard).
LINKED_RAW_STATUSES = ["historical%", "shipment%"]
SHIPPED_STATUSES = ["historical", "shipment"]
DC_SITE_TYPES = ["distributioncenter2", "distributioncenter3"]

SLIORDER_COLUMNS = [
    "line", "order_id", "part_name", "part_site", "u_actual_ship_date", "u_crd_ship", "quantity", "shippedqty",
    "customer_id", "customer_site", "status", "closed_quantity", "confirmbydate", "promiseddate", "requestdate",
    "u_acd_mad", "u_crd_mad", "u_createdate", "u_custorderid", "u_matlgr4", "u_po_line", "u_ponumber",
    "u_profit_center", "u_warehouse_source", "u_business_unit", "what", "u_hl_item", "vendorcode",
    "u_salesorderuserstatus",
]
HISTORICAL_COLUMNS = [
    "order_id", "line", "part_name", "part_site", "customer_id", "u_business_unit", "customer_site",
    "u_actual_ship_date", "u_crd_ship", "quantity", "shippedqty", "status", "closed_quantity", "requestdate",
    "u_createdate", "u_custorderid", "u_matlgr4", "u_po_line", "u_ponumber", "u_profit_center",
    "u_warehouse_source", "what", "u_hl_item", "vendorcode",
]
LINE_KEY = ["order_id", "line"]
# What staging and linking read of ``sliorders``.
LINKED_COLUMNS = [*LINE_KEY, "part_name", "quantity", "closed_quantity"]
LINK_KEY = ["lineid", "orderid", "pliid"]
ALLOCATION_KEY = ["orderid", "pliid", "itemid"]


def _low(c: str):
    return F.lower(F.col(c))


def _like_any(col, patterns: list[str]):
    cond = None
    for p in patterns:
        c = col.like(p)
        cond = c if cond is None else cond | c
    return cond


def _not_like_what_bill(col):
    return ~col.like("what%") & ~col.like("bill%")


# --------------------------------------------------------------------------- lines


def eligible_items(versions: DataFrame, hierarchy: DataFrame, parts: DataFrame, refs: DataFrame) -> DataFrame:
    """Sales item and site pairs of the eligible business unit whose part type qualifies.

    The four masters are joined before they meet the demand lines, so the large
    table joins one small table once.  Repeated master rows multiply, as the
    row-level joins would.
    """
    h = hierarchy.where(F.col("business_unit_id") == ELIGIBLE_UNIT).select("net_element_version_id")
    v = versions.select("sales_item_id", "net_element_version_id").join(h, "net_element_version_id")
    p = parts.where(_not_like_what_bill(_low("type"))).select(
        F.col("name").alias("sales_item_id"), F.col("site").alias("_site"), F.col("type").alias("_part_type"), "referencepart"
    )
    r = refs.select(F.col("value").alias("referencepart"), "u_isrlii")
    return v.join(p, "sales_item_id").join(r, "referencepart").select("sales_item_id", "_site", "u_isrlii")


def line_qualifies() -> Column:
    """What linking asks of the demand line itself: its status, order type and exclusion flag."""
    status, otype, uf5 = _low("status"), _low("order_type"), _low("u_userfield_05")
    return (
        (F.col("u_userfield_05").isNull() | ~uf5.like("iso_exclude%"))
        & (_like_any(otype, LINKED_ORDER_TYPES) | F.col("status").isin(*LINKED_RAW_STATUSES))
        & (status.like("what_comp%") | _not_like_what_bill(status))
        & ~status.like("not_approved")
        & (otype != "sto")
    )


def current_order_lines_of(
    lines: DataFrame,
    orders: DataFrame,
    parts: DataFrame,
    refs: DataFrame,
    codes: DataFrame,
    versions: DataFrame,
    hierarchy: DataFrame,
    keep_modified: bool = False,
) -> DataFrame:
    """Current demand lines eligible for linking, with shipped and closed quantities.

    A line qualifies when its item is of the eligible business unit and its
    part type is not a what-if or bill-only part; it is not excluded by
    ``u_userfield_05``; its order type is a linked type (or its raw status is
    one of the literal linked statuses); its status is ``what_comp...`` or not a
    what-if/bill status; its schedule-line category is not billable unless the
    reference part is flagged; and it is not unapproved or a stock transfer.
    Shipped lines carry their original quantity as shipped and their quantity
    as closed; other lines carry zeros.
    """
    items = eligible_items(versions, hierarchy, parts, refs)
    cat = codes.where(F.col("code_list") == "schedule_line_category").select(
        F.col("value").alias("_cat_value"), F.col("type").alias("_cat_type")
    )
    o = orders.select(
        F.col("id").alias("_oid"), F.col("type").alias("_otype"), F.col("type_controlset").alias("_octl"),
        "customer_id", "customer_site", "u_salesorderuserstatus",
    )
    j = lines.join(items, (lines.part_name == items.sales_item_id) & (lines.part_site == items._site))
    j = j.join(o, (j.order_id == o._oid) & (j.order_type == o._otype) & (j.order_type_controlset == o._octl))
    j = j.join(cat, j.u_schedulelinecategory == cat._cat_value, "left")

    status = _low("status")
    keep = line_qualifies() & (~_low("_cat_type").like("billable%") | (F.col("u_isrlii") == F.lit(True)))
    shipped = status.isin(*SHIPPED_STATUSES)
    out = j.where(keep).select(
        *[F.col(c) for c in ("line", "order_id", "part_name", "part_site", "u_actual_ship_date", "u_crd_ship", "quantity")],
        F.when(shipped, F.col("u_orig_quantity")).otherwise(F.lit(0.0)).alias("shippedqty"),
        "customer_id",
        "customer_site",
        "status",
        F.when(shipped, F.col("quantity")).otherwise(F.lit(0.0)).alias("closed_quantity"),
        "confirmbydate", "promiseddate", "requestdate", "u_acd_mad", "u_crd_mad",
        F.col("u_booked_date").alias("u_createdate"),
        "u_custorderid", "u_matlgr4", "u_po_line", "u_ponumber", "u_profit_center", "u_warehouse_source", "u_business_unit",
        text.text_before("u_workorder", "_").alias("what"),
        "u_hl_item",
        F.col("u_userfield_04").alias("vendorcode"),
        "u_salesorderuserstatus",
        *(["modified_date"] if keep_modified else []),
    )
    return out


def dc_order_lines(lines: DataFrame, parts: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct (order, line) of current demand for parts at a distribution-centre site."""
    dc = codes.where((F.col("code_list") == "site") & F.lower("type").isin(*DC_SITE_TYPES)).select(F.col("value").alias("_dc_site")).distinct()
    p = parts.select(F.col("name").alias("_pn"), F.col("site").alias("_ps")).distinct().join(dc, F.col("_ps") == F.col("_dc_site"), "left_semi")
    theirs = lines.join(p, (lines.part_name == p._pn) & (lines.part_site == p._ps), "left_semi").select(*LINE_KEY)
    return in_all_partitions(theirs, *LINE_KEY).distinct()


def historical_order_lines_of(
    actuals: DataFrame,
    headers: DataFrame,
    codes: DataFrame,
    parts: DataFrame,
    versions: DataFrame,
    hierarchy: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Shipment actuals without current distribution-centre demand, as historical order lines.

    An actual must match its header (category compared case-insensitively),
    a shipment-type demand category of an actual kind, its part master and an
    eligible sales item; outliers (and actuals with no outlier flag) are
    dropped.  Actuals whose order line has current demand at a
    distribution-centre site are left to the current lines.
    """
    h = headers.select(
        F.lower("category").alias("_hcat"),
        F.col("partcustomer_part_name").alias("_hpn"),
        F.col("partcustomer_part_site").alias("_hps"),
        F.col("partcustomer_customer_id").alias("_hci"),
        F.col("partcustomer_customer_site").alias("_hcs"),
    )
    cat = codes.where(
        (F.col("code_list") == "demand_category") & _low("value").like("shipment%") & _low("type").like("actual%")
    ).select(F.lower("value").alias("_cval"))
    p = parts.where(_not_like_what_bill(_low("type"))).select(F.col("name").alias("_pn"), F.col("site").alias("_ps"))
    hv = hierarchy.where(F.col("business_unit_id") == ELIGIBLE_UNIT).select("net_element_version_id")
    v = versions.select(F.col("sales_item_id").alias("_sid"), "net_element_version_id").join(hv, "net_element_version_id").select("_sid")

    a = actuals.where(~_low("u_outlier").like("iso_exclude%"))
    j = a.join(
        h,
        (F.lower(a.header_category) == h._hcat)
        & (a.header_partcustomer_part_name == h._hpn)
        & (a.header_partcustomer_part_site == h._hps)
        & (a.header_partcustomer_customer_id == h._hci)
        & (a.header_partcustomer_customer_site == h._hcs),
    )
    j = j.join(cat, j._hcat == cat._cval)
    j = j.join(p, (j.header_partcustomer_part_name == p._pn) & (j.header_partcustomer_part_site == p._ps))
    j = j.join(v, j.header_partcustomer_part_name == v._sid)
    dc = dc_order_lines(lines, parts, codes)
    j = j.join(dc, (j.u_order == dc.order_id) & (j.u_line == dc.line), "left_anti")
    empty = F.lit("")
    return j.select(
        F.col("u_order").alias("order_id"),
        F.col("u_line").alias("line"),
        F.col("header_partcustomer_part_name").alias("part_name"),
        F.col("header_partcustomer_part_site").alias("part_site"),
        F.col("header_partcustomer_customer_id").alias("customer_id"),
        "u_business_unit",
        F.col("header_partcustomer_customer_site").alias("customer_site"),
        dates.day_start_utc(dates.parse_us_date("date")).alias("u_actual_ship_date"),
        F.col("u_crsd").alias("u_crd_ship"),
        "quantity",
        F.col("quantity").alias("shippedqty"),
        F.lit("historical").alias("status"),
        F.col("quantity").alias("closed_quantity"),
        "requestdate",
        F.col("u_bookeddate").alias("u_createdate"),
        "u_custorderid",
        empty.alias("u_matlgr4"),
        empty.alias("u_po_line"),
        empty.alias("u_ponumber"),
        "u_profit_center",
        F.col("u_warehousesource").alias("u_warehouse_source"),
        F.col("u_hlitem").alias("what"),
        F.col("u_hlitem").alias("u_hl_item"),
        empty.alias("vendorcode"),
    )


def _compared(all_columns: list[str], columns: list[str]) -> list[str]:
    """The values up to the last of ``columns``, which decide between rows of one key."""
    values = [c for c in all_columns if c not in LINE_KEY]
    return values[: max(k for k, c in enumerate(values, 1) if c in columns)]


def consolidate_order_lines_of(current_with_modified: DataFrame, historical: DataFrame, columns: list[str] = SLIORDER_COLUMNS) -> DataFrame:
    """The keyed ``sliorders`` table: current lines, then historical lines upserted on (order, line).

    The latest current version (by modification time) stands for its key; a
    historical line overwrites the columns it carries, even with nulls, and
    leaves the five columns it lacks to the current row.

    Only ``columns`` are returned.  Rows of one key are compared column by column, so
    those behind the last one returned can't change what it holds and aren't moved.
    """
    current = current_with_modified.select(*LINE_KEY, *_compared(SLIORDER_COLUMNS, columns), "modified_date")
    latest = mutations.latest_by_key(current, LINE_KEY, "modified_date").select(*columns)
    values = _compared(HISTORICAL_COLUMNS, columns)
    hist_one = in_all_partitions(historical.select(*LINE_KEY, *values), *LINE_KEY).groupBy(*LINE_KEY).agg(F.max(F.struct(*values)).alias("_h"))
    carried = [F.col(f"_h.{c}") for c in HISTORICAL_COLUMNS if c in columns and c not in LINE_KEY]
    return mutations.upsert_columns(latest, hist_one.select(*LINE_KEY, *carried), LINE_KEY).select(*columns)


# --------------------------------------------------------------------------- linking


def item_alias_final_of(aliases: DataFrame, versions: DataFrame) -> DataFrame:
    """Master aliases plus every sales item mapped to itself, each pair once."""
    own = versions.select(F.col("sales_item_id"), F.col("sales_item_id").alias("itemaliasid"))
    return aliases.select("sales_item_id", "itemaliasid").unionByName(own).distinct()


def staged_lines_of(sliorders: DataFrame, alias_final: DataFrame, rules: DataFrame) -> DataFrame:
    """Order lines with each rule item that they count for through their item aliases, each pair once."""
    items = rules.select("itemid").distinct()
    aliases = alias_final.select(F.col("sales_item_id").alias("sli"), F.col("itemaliasid").alias("itemid")).join(items, "itemid", "left_semi").distinct()
    lines = sliorders.select("order_id", F.col("line").alias("line_id"), F.col("part_name").alias("sli"), "quantity", "closed_quantity").distinct()
    return lines.join(aliases, "sli").select("order_id", "line_id", "sli", "itemid", "quantity", "closed_quantity")


def staged_rules_of(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Staged lines with every linking rule of their item."""
    r = rules.select("pli", "itemid", "qty_per").distinct()
    return lines.join(r, "itemid").select("order_id", "line_id", "sli", "pli", "itemid", "qty_per", "quantity", "closed_quantity")


def link_candidates_of(sliorders: DataFrame, alias_final: DataFrame, rules: DataFrame) -> DataFrame:
    """Order lines staged against linking rules through their item aliases (``plilinking_stage``).

    A staged row holds its line, alias and rule whole, so it is enough that each of
    them comes once; the many staged rows themselves are never compared.
    """
    return staged_rules_of(staged_lines_of(sliorders, alias_final, rules), rules)


def order_items_of(lines: DataFrame) -> DataFrame:
    """One row per order: its rule items, sorted, and for each of them what the order's staged lines give.

    The other columns are lists with one entry per item: the smallest and the largest line
    id (text order), the summed quantities, and the quantities of the single lines.
    """
    by_item = lines.repartition("order_id").groupBy("order_id", "itemid").agg(
        F.min("line_id").alias("first"), F.max("line_id").alias("last"), F.sum("quantity").alias("open"), F.sum("closed_quantity").alias("closed"),
        F.collect_list("quantity").alias("each_open"), F.collect_list("closed_quantity").alias("each_closed"),
    )
    orders = by_item.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct("itemid", "first", "last", "open", "closed", "each_open", "each_closed"))).alias("_i"))
    return orders.select("order_id", F.col("_i.itemid").alias("items"), *[F.col(f"_i.{c}").alias(c) for c in ("first", "last", "open", "closed", "each_open", "each_closed")])


def linked_sets_of(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """The PLIs that link to each set of items that some order has.

    Which PLIs link follows from the order's items alone, so it is settled once for all
    orders with the same ones.  ``rules`` lists the PLI's items: their
    place ``at`` in the set, the number of rules, and the quantity per PLI; that is null where
    rules disagree or lack one, and ``each`` then holds the usable ones.
    """
    safe, count = F.when(F.col("qty_per") != 0, F.col("qty_per")), F.count(F.lit(1))
    agreed = F.when((F.min(safe) == F.max(safe)) & (F.count("qty_per") == count), F.min(safe))
    per_item = rules.select("pli", "itemid", "qty_per").distinct().groupBy("pli", "itemid").agg(count.alias("n"), agreed.alias("qty_per"), F.collect_list(safe).alias("each"))
    need = rules.groupBy("pli").agg(F.count_distinct("itemid").alias("_need"))
    met = orders.select("items").distinct().select("items", F.posexplode("items").alias("at", "itemid")).join(per_item, "itemid")
    found = met.groupBy("items", "pli").agg(F.sort_array(F.collect_list(F.struct("at", "n", "qty_per", "each"))).alias("rules"))
    return found.join(need, "pli").where(F.size("rules") == F.col("_need")).select("items", "pli", "rules")


def links_of_sets(orders: DataFrame, sets: DataFrame) -> DataFrame:
    """Every order with the PLIs that link to its items, and the smallest line id of their items."""
    first = F.array_min(F.transform("rules.at", lambda at: F.get("first", at)))
    none = F.lit(None).cast("double")
    return orders.select("order_id", "items", "first").join(sets, "items").select(
        F.col("order_id").alias("orderid"), F.col("pli").alias("pliid"), F.when(F.size("rules") == 1, F.get("first", F.get("rules.at", F.lit(0)))).otherwise(first).alias("lineid"),
        none.alias("pliqty"), none.alias("closed_pliqty"),
    )


def order_plis_of(stage: DataFrame, rules: DataFrame) -> DataFrame:
    """PLIs linked to each order: every rule item of the PLI occurs among the order's staged lines.

    ``lineid`` is the smallest staged line id (text order) of the PLI's items; quantities are unset.
    """
    orders = order_items_of(stage)
    return links_of_sets(orders, linked_sets_of(orders, rules))


def linked_stage_of(stage: DataFrame, order_plis: DataFrame, rules: DataFrame) -> DataFrame:
    """The staged rows of linked PLIs, the only ones that allocation needs.

    They are put together from the staged lines and the rules of the linked PLIs, so
    the rows of all other PLIs aren't moved.
    """
    lines = stage.select("order_id", "line_id", "sli", "itemid", "quantity", "closed_quantity").distinct()
    wanted = order_plis.select(F.col("orderid").alias("order_id"), F.col("pliid").alias("pli")).join(rules.select("pli", "itemid", "qty_per").distinct(), "pli")
    return lines.join(wanted, ["order_id", "itemid"]).select("order_id", "line_id", "sli", "pli", "itemid", "qty_per", "quantity", "closed_quantity")


def seed_allocation_of(stage: DataFrame, order_plis: DataFrame) -> DataFrame:
    """One allocation row per order, linked PLI and rule item (``orderspli_allocation``)."""
    s = stage.select(F.col("order_id").alias("orderid"), F.col("pli").alias("pliid"), "itemid")
    linked = in_all_partitions(order_plis.select("orderid", "pliid"), "orderid", "pliid")
    return s.join(linked, ["orderid", "pliid"], "left_semi").distinct()


def _stage_by_allocation_key(stage: DataFrame) -> DataFrame:
    return stage.select(F.col("order_id").alias("orderid"), F.col("pli").alias("pliid"), "itemid", "line_id", "qty_per", "quantity", "closed_quantity")


def staged_item_stats(stage: DataFrame) -> DataFrame:
    """Per (order, PLI, item) of the stage: available open and closed PLI units and the largest line.

    ``floor(sum(quantity) / qty_per)``; when the rows of one group disagree on
    ``qty_per`` each quantity is divided by its own before summing.  A null or
    zero ``qty_per`` gives null.  The largest line id compares as text.  One
    grouped aggregation serves both the quantity and the line columns.
    """
    s = _stage_by_allocation_key(stage)
    safe = F.when(F.col("qty_per") != 0, F.col("qty_per"))
    g = s.groupBy(*ALLOCATION_KEY).agg(
        F.min(safe).alias("_qmin"), F.max(safe).alias("_qmax"), F.count(F.col("qty_per")).alias("_qn"), F.count(F.lit(1)).alias("_n"),
        F.sum("quantity").alias("_sq"), F.sum("closed_quantity").alias("_sc"),
        F.sum(F.col("quantity") / safe).alias("_dq"), F.sum(F.col("closed_quantity") / safe).alias("_dc"),
        F.max("line_id").alias("lineid"),
    )
    uniform = (F.col("_qmin") == F.col("_qmax")) & (F.col("_qn") == F.col("_n"))
    avail = F.when(uniform, F.floor(F.col("_sq") / F.col("_qmin"))).otherwise(F.floor(F.col("_dq")))
    closed = F.when(uniform, F.floor(F.col("_sc") / F.col("_qmin"))).otherwise(F.floor(F.col("_dc")))
    return g.select(
        *ALLOCATION_KEY, avail.cast("double").alias("available_quantity"), closed.cast("double").alias("available_closed_quantity"), "lineid"
    )


def available_quantities_of(seed: DataFrame, stage: DataFrame) -> DataFrame:
    """PLI units each order's staged quantity of an item can cover, open and closed (see :func:`staged_item_stats`)."""
    stats = staged_item_stats(stage).select(*ALLOCATION_KEY, "available_quantity", "available_closed_quantity")
    return in_all_partitions(seed.select(*ALLOCATION_KEY), *ALLOCATION_KEY).join(stats, ALLOCATION_KEY, "left")


def assign_allocation_line_of(seed: DataFrame, stage: DataFrame) -> DataFrame:
    """Representative line of each allocation row: the greatest staged line id (text order)."""
    lines = staged_item_stats(stage).select(*ALLOCATION_KEY, "lineid")
    return in_all_partitions(seed.select(*ALLOCATION_KEY), *ALLOCATION_KEY).join(lines, ALLOCATION_KEY, "left")


def pli_ranks(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Dense rank of each linked PLI within its order by rule priority (smallest first).

    The window runs over distinct (order, PLI) pairs, one partition per order.
    """
    prio = rules.groupBy(F.col("pli").alias("pliid")).agg(F.min("priority").alias("_prio"))
    per_order = links.select("orderid", "pliid").distinct().join(prio, "pliid", "left")
    return per_order.select("orderid", "pliid", F.dense_rank().over(Window.partitionBy("orderid").orderBy("_prio")).alias("plirank"))


def rank_order_plis_of(seed: DataFrame, rules: DataFrame) -> DataFrame:
    """Allocation rows with the dense rank of their PLI within the order."""
    return seed.select(*ALLOCATION_KEY).join(pli_ranks(seed, rules), ["orderid", "pliid"], "left")


def ranked_sets_of(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``sets`` with the dense rank by priority of each PLI among those of its set of items."""
    prio = rules.groupBy("pli").agg(F.min("priority").alias("_prio"))
    return sets.join(prio, "pli").select("items", "pli", "rules", F.dense_rank().over(Window.partitionBy("items").orderBy("_prio")).alias("plirank"))


def _units(rule: Column, total: str, each: str) -> Column:
    """PLI units that an order's quantities of one item cover, by the sums that :func:`order_items_of` has made."""
    shares = F.flatten(F.transform(rule["each"], lambda per: F.transform(F.get(each, rule["at"]), lambda q: q / per)))
    apart = F.when(F.size(shares) > 0, F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))
    agreed = F.get(total, rule["at"]) * rule["n"] / rule["qty_per"]
    return F.floor(F.when(rule["qty_per"].isNotNull(), agreed).otherwise(apart)).cast("double")


def _allocated(rule: Column) -> list[Column]:
    """What an allocation row holds besides its order, PLI and rank."""
    return [
        F.get("items", rule["at"]).alias("itemid"), F.get("last", rule["at"]).alias("lineid"),
        _units(rule, "open", "each_open").alias("available_quantity"), _units(rule, "closed", "each_closed").alias("available_closed_quantity"),
    ]


def allocation_table(orders: DataFrame, sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``orderspli_allocation`` with available quantities, line and rank set.

    The rows and the dense ranks by priority follow from the PLIs of each order's set of
    items; the quantities and lines are those of :func:`staged_item_stats`.
    """
    each_rule = ranked_sets_of(sets, rules).select("items", "pli", "plirank", F.explode("rules").alias("_r"))
    return orders.join(each_rule, "items").select(F.col("order_id").alias("orderid"), F.col("pli").alias("pliid"), *_allocated(F.col("_r")), "plirank")


def contested_items_of(lines: DataFrame, orders: DataFrame, sets: DataFrame) -> DataFrame:
    """Per order, the places ``contested`` of its items that have a line of a contested sales item.

    An item's largest line stands for it in every allocation row of the item.  A sales item is
    contested when its lines stand in more than one such row, counted once for each rule.
    Lines are dealt out once, by order.
    """
    uses = sets.select("items", F.explode("rules").alias("_r")).groupBy("items", F.col("_r.at").alias("at")).agg(F.sum("_r.n").alias("_uses"))
    staged = lines.select("order_id", "line_id", "sli", "itemid").repartition("order_id").join(orders.select("order_id", "items"), "order_id")
    staged = staged.withColumn("at", (F.array_position("items", F.col("itemid")) - 1).cast("int")).join(uses, ["items", "at"])
    last = F.max("line_id").over(Window.partitionBy("order_id", "at"))
    standing = staged.withColumn("_uses", F.when(F.col("line_id") == last, F.col("_uses")))
    contested = standing.withColumn("_rows", F.sum("_uses").over(Window.partitionBy("order_id", "sli"))).where("_rows > 1")
    return contested.groupBy("order_id", "items").agg(F.collect_set("at").alias("contested"))


def overlapping_plis_of(lines: DataFrame, orders: DataFrame, sets: DataFrame) -> DataFrame:
    """PLIs of each order that compete for one sales item: the linked ones with a contested item."""
    competing = contested_items_of(lines, orders, sets).join(sets, "items").where(F.arrays_overlap("contested", "rules.at"))
    return competing.select(F.col("order_id").alias("orderid"), F.col("pli").alias("pliid"))


def settled_plis_of(orders: DataFrame, contested: DataFrame, ranked_sets: DataFrame) -> DataFrame:
    """One row per order and linked PLI, with all quantities that the order has for it.

    ``allocated`` lists its allocation rows, ``least`` and ``least_closed`` are their smallest quantities,
    ``competes`` tells PLIs that share a contested item.  For these ``award`` is the link with what they
    get in rank order, if anything, and ``used`` and ``used_closed`` are what all awards of the order take.
    Orders are dealt out once, and their PLIs stay with them.
    """
    at_hand = orders.repartition("order_id").join(contested.select("order_id", "contested"), "order_id", "left").join(ranked_sets, "items")
    first = F.array_min(F.transform("rules.at", lambda at: F.get("first", at)))
    plis = at_hand.select(
        F.col("order_id").alias("orderid"), F.col("pli").alias("pliid"), first.alias("lineid"), "plirank",
        F.coalesce(F.arrays_overlap("contested", "rules.at"), F.lit(False)).alias("competes"), F.transform("rules", lambda rule: F.struct(*_allocated(rule))).alias("allocated"),
    )
    plis = plis.withColumns({"least": F.array_min("allocated.available_quantity"), "least_closed": F.array_min("allocated.available_closed_quantity")})
    scarcest = F.array_min(F.filter("allocated", lambda row: row["available_quantity"] == F.col("least"))["lineid"])
    rounds = award_rounds(plis.withColumns({"_m": F.when(F.col("competes"), F.col("least")), "_c": F.when(F.col("competes"), F.col("least_closed")), "_line": scarcest}))
    award = F.when(F.col("_won"), F.struct(F.col("_line").alias("lineid"), *_award()))
    return rounds.select(*plis.columns, award.alias("award"), F.col("_total_used").alias("used"), F.col("_total_used_c").alias("used_closed"))


def pli_quantities_of(plis: DataFrame) -> DataFrame:
    """Linked quantity of non-competing PLIs: the smallest available quantity over their items."""
    return plis.where(~F.col("competes")).select("orderid", "pliid", "lineid", F.col("least").alias("pliqty"), F.col("least_closed").alias("closed_pliqty"))


def award_rounds(per_pli: DataFrame) -> DataFrame:
    """Per competing (order, PLI): whether it wins, what was consumed before its rank, and in the end.

    Ranks are processed in order within each order.  A PLI of rank r is worth
    ``_m`` (its smallest available quantity) minus what earlier ranks consumed.
    Because every award subtracts one amount from all competing rows of the
    order, what ranks before r consumed equals ``max(0, largest _m of those
    ranks)``; closed quantity consumed equals the largest closed quantity
    awarded at the latest earlier rank with such an award, or 0.  Two windows
    per order, ordered by rank, give both without iterating.

    The form relies on one rank per (order, PLI) and on competing PLIs having
    no quantity from earlier steps.  PLIs with neither ``_m`` nor ``_c`` take no part.
    """
    earlier = Window.partitionBy("orderid").orderBy("plirank").rangeBetween(Window.unboundedPreceding, -1)
    same_rank = Window.partitionBy("orderid", "plirank")
    used = F.greatest(F.lit(0.0), F.coalesce(F.max("_m").over(earlier), F.lit(0.0)))
    t = per_pli.withColumn("_used", used).withColumn("_won", (F.col("_m") - F.col("_used")) > 0)
    t = t.withColumn("_rank_c", F.max(F.when(F.col("_won"), F.col("_c"))).over(same_rank))
    t = t.withColumn("_used_c", F.coalesce(F.last("_rank_c", ignorenulls=True).over(earlier), F.lit(0.0)))
    whole = Window.partitionBy("orderid").orderBy("plirank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = t.withColumn("_total_used", F.greatest(F.lit(0.0), F.coalesce(F.max("_m").over(whole), F.lit(0.0))))
    return t.withColumn("_total_used_c", F.coalesce(F.last("_rank_c", ignorenulls=True).over(whole), F.lit(0.0)))


def _award() -> list[Column]:
    return [(F.col("_m") - F.col("_used")).alias("pliqty"), (F.col("_c") - F.col("_used_c")).alias("closed_pliqty")]


def allocate_by_rank_of(allocation: DataFrame, overlap: DataFrame) -> DataFrame:
    """Awards to competing PLIs in rank order: (orderid, pliid, lineid, pliqty, closed_pliqty)."""
    rows = allocation.join(overlap.select("orderid", "pliid"), ["orderid", "pliid"], "left_semi")
    per_pli = rows.groupBy("orderid", "pliid").agg(
        F.min("available_quantity").alias("_m"),
        F.min("available_closed_quantity").alias("_c"),
        F.min(F.when(F.col("available_quantity").isNotNull(), F.struct("available_quantity", "lineid"))).alias("_at"),
        F.min("plirank").alias("plirank"),
    )
    return award_rounds(per_pli).where("_won").select("orderid", "pliid", F.col("_at.lineid").alias("lineid"), *_award())


def awards_of(plis: DataFrame) -> DataFrame:
    """The awards among the rows of :func:`settled_plis_of`."""
    return plis.where(F.col("award").isNotNull()).select("orderid", "pliid", "award.*")


def allocation_after_awards(plis: DataFrame) -> DataFrame:
    """``orderspli_allocation`` with the quantities left once every rank has been awarded (see :func:`award_rounds`)."""
    rows = plis.select("orderid", "pliid", "plirank", *[F.when(F.col("competes"), F.col(c)).otherwise(0.0).alias(c) for c in ("used", "used_closed")], F.inline("allocated"))
    left = [(F.col(c) - F.col(used)).alias(c) for c, used in (("available_quantity", "used"), ("available_closed_quantity", "used_closed"))]
    return rows.select(*ALLOCATION_KEY, "lineid", *left, "plirank")


def link_by_bom_of(sliorders: DataFrame, bom: DataFrame) -> DataFrame:
    """Links of order lines to each planning item whose bill of materials lists the line's part."""
    lines = sliorders.select(F.col("order_id").alias("orderid"), F.col("line").alias("lineid"), F.col("part_name").alias("sli"))
    return lines.join(bom.select("sli", F.col("pli").alias("pliid")).distinct(), "sli").select("orderid", "lineid", "pliid").distinct()


def add_links(orderspli: DataFrame, links: DataFrame) -> DataFrame:
    """``orderspli`` with the links it lacks, which have no quantities yet."""
    none = F.lit(None).cast("double")
    known = in_all_partitions(orderspli.select(*LINK_KEY), *LINK_KEY)
    new = links.join(known, LINK_KEY, "left_anti").select(*LINK_KEY, none.alias("pliqty"), none.alias("closed_pliqty"))
    return orderspli.select(*LINK_KEY, "pliqty", "closed_pliqty").unionByName(new)


def free_link() -> Column:
    """The link of a non-competing PLI with its quantities, in a row of :func:`settled_plis_of`."""
    return F.when(~F.col("competes"), F.struct("lineid", F.col("least").alias("pliqty"), F.col("least_closed").alias("closed_pliqty")))


def upserted_links_of(plis: DataFrame, *versions: Column) -> DataFrame:
    """``orderspli``: links without quantities, then each of ``versions`` upserted on (lineid, orderid, pliid).

    A version is a link or null in the row of its order and PLI.  All links with one key
    are in one row, so a later one replaces an earlier one right there.  ``allocated`` tells
    whether the PLI has allocation rows in the order.
    """
    none = F.lit(None).cast("double")
    links = [F.struct("lineid", none.alias("pliqty"), none.alias("closed_pliqty")), *versions]
    standing = []
    for k, link in enumerate(links):
        for later in links[k + 1 :]:
            link = F.when(~F.coalesce(later["lineid"] == link["lineid"], F.lit(False)), link)
        standing.append(link)
    return plis.select("orderid", "pliid", (F.size("allocated") > 0).alias("allocated"), F.inline(F.array_compact(F.array(*standing))))


def purge_unallocated_of(links: DataFrame) -> DataFrame:
    """Delete links with no quantity whose PLI is allocated in the order, then zero null quantities."""
    kept = links.where(F.col("pliqty").isNotNull() | ~F.col("allocated"))
    return kept.na.fill(0.0, subset=["pliqty", "closed_pliqty"]).select("orderid", "pliid", "lineid", "pliqty", "closed_pliqty")


def purge_duplicates_of(links: DataFrame) -> DataFrame:
    """One link per (order, PLI): the highest quantity, then the smallest line id."""
    filled = links.na.fill(0.0, subset=["pliqty", "closed_pliqty"])
    best = filled.groupBy("orderid", "pliid").agg(F.min(F.struct((-F.col("pliqty")).alias("_neg"), "lineid", "closed_pliqty")).alias("_b"))
    return best.select("orderid", "pliid", F.col("_b.lineid").alias("lineid"), (-F.col("_b._neg")).alias("pliqty"), F.col("_b.closed_pliqty").alias("closed_pliqty"))


# --------------------------------------------------------------------------- runs


@dataclass
class LinkingRun:
    """All stages of one linking run over a set of input tables.

    ``keep`` decides what happens to each stage result before later stages
    use it: the identity keeps one lazy plan (handy for a single stage),
    :meth:`written` writes each stage table to shared storage so later stages
    read the written version and a lost executor never recomputes the chain.
    """

    tables: dict[str, DataFrame]
    keep: Callable[[str, DataFrame], DataFrame] = field(default=lambda name, df: df)
    #: The columns of ``sliorders`` that the run needs.
    columns: list[str] = field(default_factory=lambda: SLIORDER_COLUMNS)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, **kw) -> "LinkingRun":
        return cls({t: load(spark, data_dir, t) for t in LINKING_TABLES}, **kw)

    def t(self, name: str) -> DataFrame:
        return self.tables[name]

    @cached_property
    def current_with_modified(self) -> DataFrame:
        t = self.t
        return current_order_lines_of(
            t("demand_lines"), t("demand_orders"), t("plan_parts"), t("reference_parts"), t("code_values"),
            t("salesitem_versions"), t("product_hierarchy"), keep_modified=True,
        )

    @cached_property
    def current(self) -> DataFrame:
        return self.current_with_modified.drop("modified_date")

    @cached_property
    def historical(self) -> DataFrame:
        t = self.t
        return historical_order_lines_of(
            t("demand_actuals"), t("demand_headers"), t("code_values"), t("plan_parts"), t("salesitem_versions"),
            t("product_hierarchy"), t("demand_lines"),
        )

    @cached_property
    def sliorders(self) -> DataFrame:
        historical = self.keep("historical_lines", self.historical.select(*LINE_KEY, *_compared(HISTORICAL_COLUMNS, self.columns)))
        return self.keep("sliorders", consolidate_order_lines_of(self.current_with_modified, historical, self.columns))

    @cached_property
    def alias_final(self) -> DataFrame:
        return self.keep("itemalias_final", item_alias_final_of(self.t("item_aliases"), self.t("salesitem_versions")))

    @cached_property
    def staged(self) -> tuple[DataFrame, DataFrame]:
        """The staged lines and the staging table, which has them once for every rule of their item."""
        lines = self.keep("plilinking_lines", staged_lines_of(self.sliorders, self.alias_final, self.t("linking_rules")))
        return lines, self.keep("plilinking_stage", staged_rules_of(lines, self.t("linking_rules")))

    @property
    def stage(self) -> DataFrame:
        return self.staged[1]

    @cached_property
    def order_items(self) -> DataFrame:
        return self.keep("order_items", order_items_of(self.staged[0]))

    @cached_property
    def linked_sets(self) -> DataFrame:
        return self.keep("linked_sets", linked_sets_of(self.order_items, self.t("linking_rules")))

    @cached_property
    def order_plis(self) -> DataFrame:
        return self.keep("orderspli_linked", links_of_sets(self.order_items, self.linked_sets))

    @cached_property
    def linked_stage(self) -> DataFrame:
        return self.keep("plilinking_stage_linked", linked_stage_of(self.staged[0], self.order_plis, self.t("linking_rules")))

    @cached_property
    def seed(self) -> DataFrame:
        return seed_allocation_of(self.linked_stage, self.order_plis)

    @cached_property
    def allocation(self) -> DataFrame:
        return self.keep("orderspli_allocation", allocation_table(self.order_items, self.linked_sets, self.t("linking_rules")))

    @cached_property
    def overlap(self) -> DataFrame:
        return self.keep("overlapping_plis", overlapping_plis_of(self.staged[0], self.order_items, self.linked_sets))

    @cached_property
    def settled(self) -> DataFrame:
        ranked = self.keep("ranked_sets", ranked_sets_of(self.linked_sets, self.t("linking_rules")))
        contested = self.keep("contested_items", contested_items_of(self.staged[0], self.order_items, self.linked_sets))
        return self.keep("settled_plis", settled_plis_of(self.order_items, contested, ranked))

    @cached_property
    def pli_quantities(self) -> DataFrame:
        return pli_quantities_of(self.settled)

    @cached_property
    def awards(self) -> DataFrame:
        return awards_of(self.settled)

    @cached_property
    def allocation_after(self) -> DataFrame:
        return self.keep("orderspli_allocation_final", allocation_after_awards(self.settled))

    @cached_property
    def links_before_purge(self) -> DataFrame:
        return upserted_links_of(self.settled, free_link(), F.col("award"))

    @cached_property
    def purged_unallocated(self) -> DataFrame:
        return purge_unallocated_of(self.links_before_purge)

    @cached_property
    def orderspli(self) -> DataFrame:
        return self.keep("orderspli", purge_duplicates_of(self.purged_unallocated))

    @staticmethod
    def written(spark: SparkSession, base: str | None = None, names: set[str] | None = None) -> Callable[[str, DataFrame], DataFrame]:
        """Write each stage table (or only those in ``names``) under ``base`` and read it back.

        ``base`` defaults to a fresh run folder.  Tables left out stay lazy
        plans; that suits tables a run reads only once.
        """
        base = base or run_dir(spark, "order_linking")

        def keep(name: str, df: DataFrame) -> DataFrame:
            if names is not None and name not in names:
                return df
            path = f"{base}/{name}"
            df.write.parquet(path)
            return spark.read.parquet(path)

        return keep


def run_order_linking(spark: SparkSession, tables: dict[str, DataFrame], audit_path: str | None = None) -> tuple[LinkingRun, DataFrame]:
    """Run every stage, writing each table, and return the run with its audit.

    One audit row per written table: name, elapsed time, row count of the
    final version, success flag, message and time of the record.  The run
    stops at the first failed stage, which is recorded with status false.
    The audit rows are appended to the audit table at ``audit_path`` (by
    default ``order_link_audit`` in the shared folder, where all runs meet).
    Counts come from the footers of the written files.
    """
    base = run_dir(spark, "order_linking")
    run = LinkingRun(tables, keep=LinkingRun.written(spark, base))
    audit = StageAudit()
    stages = [
        ("sliorders", lambda: run.sliorders),
        ("itemalias_final", lambda: run.alias_final),
        ("plilinking_stage", lambda: run.stage),
        ("orderspli_allocation", lambda: run.allocation_after),
        ("orderspli", lambda: run.orderspli),
    ]
    for name, build in stages:
        started = time.monotonic()
        try:
            df = build()
            count = df.count()
            audit.record(name, started, count, True, f"{name} written")
        except Exception as exc:  # the failure is the audit row's content
            audit.record(name, started, None, False, f"{type(exc).__name__}: {exc}")
            break
    path = audit_path or f"{shared_dir(spark)}/order_link_audit"
    audit.to_frame(spark).write.mode("append").parquet(path)
    return run, spark.read.parquet(path)


# --------------------------------------------------------------------------- jobs

# Stage tables that later stages read more than once; single-stage jobs write
# these (cutting lineage where plans branch) and leave once-read tables lazy.
# Historical lines are written too, so no task holds their joins and the consolidation at once.
REUSED_TABLES = {
    "historical_lines", "sliorders",
    "plilinking_lines", "plilinking_stage", "order_items", "linked_sets", "orderspli_linked", "plilinking_stage_linked", "orderspli_allocation", "overlapping_plis",
    "ranked_sets", "contested_items", "settled_plis",
}


def _stage_run(spark: SparkSession, data_dir: str, *own: str) -> LinkingRun:
    columns = SLIORDER_COLUMNS if "sliorders" in own else LINKED_COLUMNS
    return LinkingRun.load(spark, data_dir, keep=LinkingRun.written(spark, names=REUSED_TABLES | set(own)), columns=columns)


def _upserted(run: LinkingRun, link: Column, quantities: DataFrame) -> DataFrame:
    """``quantities``, once the ``link`` of each of their rows is in a new version of ``orderspli``."""
    written(upserted_links_of(run.settled, link).drop("allocated"), "orderspli")
    return written(quantities, "orderspli-quantities")


def current_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current demand lines eligible for linking (the current part of ``sliorders``)."""
    return _stage_run(spark, data_dir).current


def historical_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment actuals turned into historical order lines (the historical part of ``sliorders``)."""
    return _stage_run(spark, data_dir).historical


def consolidate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed ``sliorders`` table, written as a new version."""
    run = _stage_run(spark, data_dir, "sliorders")
    return run.sliorders


def item_alias_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``itemalias_final`` table, written as a new version."""
    run = _stage_run(spark, data_dir, "itemalias_final")
    return run.alias_final


def link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``plilinking_stage`` table, written as a new version."""
    return _stage_run(spark, data_dir).stage


def order_plis(spark: SparkSession, data_dir: str) -> DataFrame:
    """PLIs linked to each order (first version of ``orderspli``)."""
    return _stage_run(spark, data_dir).order_plis


def seed_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One allocation row per order, linked PLI and rule item."""
    return written(_stage_run(spark, data_dir).seed, "orderspli_allocation")


def available_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available open and closed PLI units per allocation row."""
    run = _stage_run(spark, data_dir)
    return written(available_quantities_of(run.seed, run.linked_stage), "orderspli_allocation")


def assign_allocation_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representative (largest) line of each allocation row."""
    run = _stage_run(spark, data_dir)
    return written(assign_allocation_line_of(run.seed, run.linked_stage), "orderspli_allocation")


def rank_order_plis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each allocation row's PLI within its order."""
    run = _stage_run(spark, data_dir)
    return written(rank_order_plis_of(run.seed, run.t("linking_rules")), "orderspli_allocation")


def overlapping_plis(spark: SparkSession, data_dir: str) -> DataFrame:
    """PLIs of each order that compete for one sales item."""
    return _stage_run(spark, data_dir).overlap


def pli_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities of PLIs that compete with no other PLI of their order."""
    run = _stage_run(spark, data_dir)
    return _upserted(run, free_link(), run.pli_quantities)


def allocate_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities awarded to competing PLIs in rank order."""
    run = _stage_run(spark, data_dir)
    written(run.allocation_after, "orderspli_allocation")
    return _upserted(run, F.col("award"), run.awards)


def link_by_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links from the planning bill of materials, added to ``orderspli``."""
    run = _stage_run(spark, data_dir)
    links = written(link_by_bom_of(run.sliorders, load(spark, data_dir, "plan_bom")), "bom-links")
    written(add_links(run.order_plis, links), "orderspli")
    return links


def purge_unallocated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``orderspli`` after all upserts, without unallocated links, nulls zeroed."""
    return written(_stage_run(spark, data_dir).purged_unallocated, "orderspli")


def purge_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final ``orderspli``: one link per order and PLI."""
    return written(_stage_run(spark, data_dir).orderspli, "orderspli")


def link_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole linking job; returns the final ``orderspli`` table."""
    run, _ = run_order_linking(spark, {t: load(spark, data_dir, t) for t in LINKING_TABLES})
    return run.orderspli


def order_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole linking job; returns its records in the audit table, which all runs share."""
    started = dt.datetime.now(dt.timezone.utc)
    _, audit = run_order_linking(spark, {t: load(spark, data_dir, t) for t in LINKING_TABLES})
    return audit.where(F.col("generatedate") >= F.lit(started))


# --------------------------------------------------------------------------- statements of results

CURRENT_ORDER_LINES_SQL = """
select d.line, d.order_id, d.part_name, d.part_site, d.u_actual_ship_date, d.u_crd_ship, d.quantity,
  case when lower(d.status) in ('historical', 'shipment') then d.u_orig_quantity else 0 end as shippedqty,
  o.customer_id, o.customer_site, d.status,
  case when lower(d.status) in ('historical', 'shipment') then d.quantity else 0 end as closed_quantity,
  d.confirmbydate, d.promiseddate, d.requestdate, d.u_acd_mad, d.u_crd_mad, d.u_booked_date as u_createdate,
  d.u_custorderid, d.u_matlgr4, d.u_po_line, d.u_ponumber, d.u_profit_center, d.u_warehouse_source,
  d.u_business_unit, split_part(d.u_workorder, '_', 1) as what, d.u_hl_item, d.u_userfield_04 as vendorcode,
  o.u_salesorderuserstatus
from demand_lines d
join salesitem_versions s on d.part_name = s.sales_item_id
join product_hierarchy h on h.net_element_version_id = s.net_element_version_id
join plan_parts p on p.name = d.part_name and p.site = d.part_site
join reference_parts r on p.referencepart = r.value
join demand_orders o on d.order_id = o.id and d.order_type = o.type and d.order_type_controlset = o.type_controlset
left join (select * from code_values where code_list = 'schedule_line_category') c on c.value = d.u_schedulelinecategory
where h.business_unit_id = 'APPLICATION'
  and lower(p.type) not like 'what%' and lower(p.type) not like 'bill%'
  and (d.u_userfield_05 is null or lower(d.u_userfield_05) not like 'iso_exclude%')
  and (lower(d.order_type) like 'cso%' or lower(d.order_type) like 'rli' or lower(d.order_type) like 'shipment%'
       or lower(d.order_type) like 'lent%' or lower(d.order_type) like 'iso%' or d.status in ('historical%', 'shipment%'))
  and (lower(d.status) like 'what_comp%' or (lower(d.status) not like 'what%' and lower(d.status) not like 'bill%'))
  and (lower(c.type) not like 'billable%' or r.u_isrlii = true)
  and lower(d.status) not like 'not_approved' and lower(d.order_type) <> 'sto'
"""

HISTORICAL_ORDER_LINES_SQL = """
select a.u_order as order_id, a.u_line as line, a.header_partcustomer_part_name as part_name,
  a.header_partcustomer_part_site as part_site, a.header_partcustomer_customer_id as customer_id, a.u_business_unit,
  a.header_partcustomer_customer_site as customer_site,
  case when regexp_full_match(a.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then try_strptime(a.date, '%m/%d/%Y') end
    as u_actual_ship_date,
  a.u_crsd as u_crd_ship, a.quantity, a.quantity as shippedqty, 'historical' as status, a.quantity as closed_quantity,
  a.requestdate, a.u_bookeddate as u_createdate, a.u_custorderid, '' as u_matlgr4, '' as u_po_line, '' as u_ponumber,
  a.u_profit_center, a.u_warehousesource as u_warehouse_source, a.u_hlitem as what, a.u_hlitem as u_hl_item,
  '' as vendorcode
from demand_actuals a
join demand_headers h on lower(a.header_category) = lower(h.category)
  and a.header_partcustomer_part_name = h.partcustomer_part_name and a.header_partcustomer_part_site = h.partcustomer_part_site
  and a.header_partcustomer_customer_id = h.partcustomer_customer_id
  and a.header_partcustomer_customer_site = h.partcustomer_customer_site
join code_values c on c.code_list = 'demand_category' and lower(c.value) = lower(h.category)
join plan_parts p on p.name = a.header_partcustomer_part_name and p.site = a.header_partcustomer_part_site
join salesitem_versions s on s.sales_item_id = a.header_partcustomer_part_name
join product_hierarchy ph on ph.net_element_version_id = s.net_element_version_id
where ph.business_unit_id = 'APPLICATION' and lower(p.type) not like 'what%' and lower(p.type) not like 'bill%'
  and lower(c.value) like 'shipment%' and lower(c.type) like 'actual%' and lower(a.u_outlier) not like 'iso_exclude%'
  and not exists (
    select 1 from demand_lines d
    join plan_parts p2 on p2.name = d.part_name and p2.site = d.part_site
    join code_values cs on cs.code_list = 'site' and cs.value = p2.site
                       and lower(cs.type) in ('distributioncenter2', 'distributioncenter3')
    where d.order_id = a.u_order and d.line = a.u_line)
"""

ITEM_ALIAS_FINAL_SQL = """
select sales_item_id, itemaliasid from item_aliases
union
select sales_item_id, sales_item_id from salesitem_versions
"""

EXPORT_ORDER_LINES_JSON_SQL = (
    "select order_id, line, part_name, quantity, status, u_createdate from (" + CURRENT_ORDER_LINES_SQL + ")"
)

# Statements of the staging, linking and allocation stages over a written
# ``sliorders`` table (whose values for tied keys are open) and the input tables.
STAGE_FROM_SLIORDERS_SQL = """
with af as (select sales_item_id, itemaliasid from item_aliases
            union select sales_item_id, sales_item_id from salesitem_versions)
select distinct s.order_id, s.line as line_id, s.part_name as sli, r.pli, r.itemid, r.qty_per, s.quantity, s.closed_quantity
from sliorders s join af on af.sales_item_id = s.part_name join linking_rules r on r.itemid = af.itemaliasid
"""

ORDER_PLIS_FROM_STAGE_SQL = """
with need as (select pli, count(distinct itemid) as n from linking_rules group by pli),
have as (select order_id, pli, count(distinct itemid) as n, min(line_id) as lineid from stage group by 1, 2)
select h.order_id as orderid, h.pli as pliid, h.lineid, null::double as pliqty, null::double as closed_pliqty
from have h join need n on n.pli = h.pli and n.n = h.n
"""

SEED_FROM_STAGE_SQL = """
select distinct st.order_id as orderid, st.pli as pliid, st.itemid from stage st
where exists (select 1 from order_plis o where o.orderid = st.order_id and o.pliid = st.pli)
"""

ALLOCATION_FROM_STAGE_SQL = """
with s as (select order_id as orderid, pli as pliid, itemid, line_id, quantity, closed_quantity,
                  case when qty_per <> 0 then qty_per end as qp, qty_per from stage),
g as (select orderid, pliid, itemid, max(line_id) as lineid,
        case when min(qp) = max(qp) and count(qty_per) = count(*) then floor(sum(quantity) / min(qp))
             else floor(sum(quantity / qp)) end as available_quantity,
        case when min(qp) = max(qp) and count(qty_per) = count(*) then floor(sum(closed_quantity) / min(qp))
             else floor(sum(closed_quantity / qp)) end as available_closed_quantity
      from s group by 1, 2, 3),
prio as (select pli as pliid, min(priority) as p from linking_rules group by 1),
rk as (select orderid, pliid, dense_rank() over (partition by orderid order by p) as plirank
       from (select distinct orderid, pliid from seed) d left join prio using (pliid))
select seed.orderid, seed.pliid, seed.itemid, g.lineid, g.available_quantity, g.available_closed_quantity,
       cast(rk.plirank as integer) as plirank
from seed left join g using (orderid, pliid, itemid) left join rk using (orderid, pliid)
"""

OVERLAP_FROM_ALLOCATION_SQL = """
with j as (select st.order_id, st.sli from stage st join allocation a on st.order_id = a.orderid and st.pli = a.pliid
           and st.itemid = a.itemid and st.line_id = a.lineid),
c as (select order_id, sli from j group by 1, 2 having count(*) > 1)
select distinct st.order_id as orderid, st.pli as pliid from stage st join c using (order_id, sli)
where exists (select 1 from order_plis o where o.orderid = st.order_id and o.pliid = st.pli)
"""

PLI_QUANTITIES_FROM_ALLOCATION_SQL = """
select o.orderid, o.pliid, o.lineid, m.pliqty, m.closed_pliqty
from order_plis o
left join (select orderid, pliid, min(available_quantity) as pliqty, min(available_closed_quantity) as closed_pliqty
           from allocation group by 1, 2) m using (orderid, pliid)
where not exists (select 1 from overlap v where v.orderid = o.orderid and v.pliid = o.pliid)
"""

LINKS_FROM_AWARDS_SQL = """
with links as (
  select orderid, pliid, lineid, pliqty, closed_pliqty, 0 as v from order_plis
  union all select orderid, pliid, lineid, pliqty, closed_pliqty, 1 from pli_quantities
  union all select orderid, pliid, lineid, pliqty, closed_pliqty, 2 from awards),
best as (select * from links qualify row_number() over (partition by lineid, orderid, pliid order by v desc) = 1)
select orderid, pliid, lineid, coalesce(pliqty, 0) as pliqty, coalesce(closed_pliqty, 0) as closed_pliqty from best b
where not (b.pliqty is null and exists (select 1 from seed s where s.orderid = b.orderid and s.pliid = b.pliid))
"""

FINAL_LINKS_SQL = """
select orderid, pliid, lineid, pliqty, closed_pliqty from purged
qualify row_number() over (partition by orderid, pliid order by pliqty desc, lineid asc) = 1
"""
