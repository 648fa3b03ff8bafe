"""Reports over demand lines, orders, shipment actuals and the star schema.

Each ``*_SQL`` constant states the same result in plain SQL over tables
registered under their own names; tests compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.operators import aggregates, relational
from orderflow.operators.windows import global_row_numbers, spread_ranks, window_ranks
from orderflow.session import load

HIGH_VALUE_THRESHOLD = 3_000_000.0


def high_value_customers_of(orders: DataFrame, customer: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Customers whose summed order value reaches ``threshold``, with their names."""
    totals = orders.groupBy("o_custkey").agg(F.sum("o_totalprice").alias("total")).where(F.col("total") >= threshold)
    cust = customer.select("c_custkey", "c_name")
    return totals.join(cust, totals.o_custkey == cust.c_custkey).select("c_custkey", "c_name", "total")


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose total order value reaches 3,000,000, with their names."""
    return high_value_customers_of(load(spark, data_dir, "orders"), load(spark, data_dir, "customer"))


HIGH_VALUE_CUSTOMERS_SQL = """
select c.c_custkey, c.c_name, t.total
from (select o_custkey, sum(o_totalprice) as total from orders group by o_custkey) t
join customer c on c.c_custkey = t.o_custkey
where t.total >= 3000000
"""


def lines_per_sales_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand lines per sales item: shows which items are hot keys.

    The result is unordered (sorting it would add a range shuffle); readers
    wanting the largest first sort the small result themselves.
    """
    lines = load(spark, data_dir, "demand_lines")
    return lines.groupBy("part_name").agg(F.count(F.lit(1)).alias("lines"))


LINES_PER_SALES_ITEM_SQL = "select part_name, count(*) as lines from demand_lines group by part_name"


def quantity_stats_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity statistics per site and business unit (nulls form their own groups)."""
    lines = load(spark, data_dir, "demand_lines")
    return aggregates.group_stats(lines, ["part_site", "u_business_unit"], "quantity")


QUANTITY_STATS_BY_SITE_SQL = """
select part_site, u_business_unit, sum(quantity) as total, count(quantity) as n,
       min(quantity) as min_qty, max(quantity) as max_qty, avg(quantity) as avg_qty
from demand_lines group by part_site, u_business_unit
"""


def customers_per_sales_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers that received shipments of each sales item."""
    acts = load(spark, data_dir, "demand_actuals")
    return acts.groupBy("header_partcustomer_part_name").agg(
        F.countDistinct("header_partcustomer_customer_id").alias("customers")
    )


CUSTOMERS_PER_SALES_ITEM_SQL = """
select header_partcustomer_part_name, count(distinct header_partcustomer_customer_id) as customers
from demand_actuals group by header_partcustomer_part_name
"""


def order_sales_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the sorted distinct sales items of its lines."""
    lines = load(spark, data_dir, "demand_lines")
    return lines.groupBy("order_id").agg(aggregates.sorted_set("part_name").alias("items"))


ORDER_SALES_ITEMS_SQL = """
select order_id, coalesce(list_sort(list_distinct(list(part_name) filter (where part_name is not null))), []) as items
from demand_lines group by order_id
"""


def busy_sales_items(spark: SparkSession, data_dir: str, min_lines: int = 100) -> DataFrame:
    """Sales items with at least ``min_lines`` demand lines, with their total quantity."""
    lines = load(spark, data_dir, "demand_lines")
    return (
        lines.groupBy("part_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("total_qty"))
        .where(F.col("lines") >= min_lines)
    )


BUSY_SALES_ITEMS_SQL = """
select part_name, count(*) as lines, sum(quantity) as total_qty
from demand_lines group by part_name having count(*) >= 100
"""

PIVOT_UNITS = ["APPLICATION", "SERVICES", "HARDWARE"]


def shipped_quantity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped quantity per site, one column pair per business unit.

    The pivot values are listed, so Spark needs no extra pass to find them.
    """
    acts = load(spark, data_dir, "demand_actuals")
    return (
        acts.groupBy("header_partcustomer_part_site")
        .pivot("u_business_unit", PIVOT_UNITS)
        .agg(F.sum("quantity").alias("qty"), F.count(F.lit(1)).alias("n"))
    )


SHIPPED_QUANTITY_PIVOT_SQL = """
select header_partcustomer_part_site,
  sum(quantity) filter (where u_business_unit = 'APPLICATION') as APPLICATION_qty,
  nullif(count(*) filter (where u_business_unit = 'APPLICATION'), 0) as APPLICATION_n,
  sum(quantity) filter (where u_business_unit = 'SERVICES') as SERVICES_qty,
  nullif(count(*) filter (where u_business_unit = 'SERVICES'), 0) as SERVICES_n,
  sum(quantity) filter (where u_business_unit = 'HARDWARE') as HARDWARE_qty,
  nullif(count(*) filter (where u_business_unit = 'HARDWARE'), 0) as HARDWARE_n
from demand_actuals group by header_partcustomer_part_site
"""


def quantity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of line quantities."""
    q = F.col("quantity")
    return load(spark, data_dir, "demand_lines").agg(
        F.count(q).alias("n"), F.avg(q).alias("mean"), F.stddev_samp(q).alias("stddev"), F.min(q).alias("min_qty"), F.max(q).alias("max_qty")
    )


QUANTITY_SUMMARY_SQL = """
select count(quantity) as n, avg(quantity) as mean, stddev_samp(quantity) as stddev,
       min(quantity) as min_qty, max(quantity) as max_qty from demand_lines
"""


def smallest_line_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the smallest quantity and the smallest line holding it."""
    lines = load(spark, data_dir, "demand_lines")
    best = aggregates.group_argmin(lines, ["order_id"], "quantity", "line")
    return best.select("order_id", F.col("quantity").alias("min_qty"), "line")


SMALLEST_LINE_PER_ORDER_SQL = """
with m as (select order_id, min(quantity) as min_qty from demand_lines where quantity is not null group by order_id)
select m.order_id, m.min_qty, min(d.line) as line
from m join demand_lines d on d.order_id = m.order_id and d.quantity = m.min_qty
group by m.order_id, m.min_qty
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased, single-space-separated word across all documents."""
    return aggregates.word_count(load(spark, data_dir, "documents"), "text")


WORD_COUNT_SQL = """
select lower(w) as word, count(*) as n
from (select unnest(string_split(text, ' ')) as w from documents where text is not null)
group by lower(w)
"""


def count_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows per business unit by a user aggregate, beside the built-in non-null count."""
    from orderflow.functions.udfs import count_all_rows

    lines = load(spark, data_dir, "demand_lines")
    custom = count_all_rows(lines, ["u_business_unit"], "rows")
    builtin = lines.groupBy("u_business_unit").agg(F.count("quantity").alias("non_null"))
    joined = custom.alias("c").join(builtin.alias("b"), F.col("c.u_business_unit").eqNullSafe(F.col("b.u_business_unit")))
    return joined.select(F.col("c.u_business_unit").alias("u_business_unit"), "rows", "non_null")


COUNT_ROWS_WITH_NULLS_SQL = """
select u_business_unit, count(*) as rows, count(quantity) as non_null from demand_lines group by u_business_unit
"""


def distinct_customer_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer and customer-site pairs of the order headers."""
    return load(spark, data_dir, "demand_orders").select("customer_id", "customer_site").distinct()


DISTINCT_CUSTOMER_SITES_SQL = "select distinct customer_id, customer_site from demand_orders"


def order_alias_sets_of(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per order, the sorted distinct item aliases of its lines and a GEAR flag.

    Lines are reduced to distinct (order, part) before the join, so a hot
    sales item meets the alias table once per order rather than once per line.
    """
    parts = lines.select("order_id", "part_name").distinct()
    al = aliases.select(F.col("sales_item_id").alias("part_name"), "itemaliasid").distinct()
    joined = parts.join(al, on="part_name", how="left")
    sets = joined.groupBy("order_id").agg(aggregates.sorted_set("itemaliasid").alias("aliases"))
    return sets.withColumn("has_gear", F.array_contains("aliases", "GEAR"))


def order_alias_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the sorted item aliases of its lines and whether GEAR is among them."""
    return order_alias_sets_of(load(spark, data_dir, "demand_lines"), load(spark, data_dir, "item_aliases"))


ORDER_ALIAS_SETS_SQL = """
select d.order_id,
       coalesce(list_sort(list_distinct(list(a.itemaliasid) filter (where a.itemaliasid is not null))), []) as aliases,
       coalesce(bool_or(a.itemaliasid = 'GEAR'), false) as has_gear
from demand_lines d left join item_aliases a on a.sales_item_id = d.part_name
group by d.order_id
"""


def explode_order_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order and item alias."""
    sets = order_alias_sets(spark, data_dir)
    return sets.select("order_id", F.explode("aliases").alias("itemaliasid"))


EXPLODE_ORDER_ALIASES_SQL = """
select distinct d.order_id, a.itemaliasid
from demand_lines d join item_aliases a on a.sales_item_id = d.part_name
"""


def encode_order_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order header as nested JSON text; null fields are left out."""
    o = load(spark, data_dir, "demand_orders")
    doc = F.struct(
        "id",
        "type",
        F.struct("customer_id", "customer_site").alias("customer"),
        F.col("u_salesorderuserstatus").alias("status"),
    )
    return o.select("id", F.to_json(doc).alias("json"))


ENCODE_ORDER_JSON_SQL = """
select id,
  '{' || concat_ws(',',
    case when id is not null then '"id":' || to_json(id) end,
    case when type is not null then '"type":' || to_json(type) end,
    '"customer":{' || concat_ws(',',
        case when customer_id is not null then '"customer_id":' || to_json(customer_id) end,
        case when customer_site is not null then '"customer_site":' || to_json(customer_site) end) || '}',
    case when u_salesorderuserstatus is not null then '"status":' || to_json(u_salesorderuserstatus) end) || '}' as json
from demand_orders
"""


def order_revenue_report(spark: SparkSession, data_dir: str, statuses: tuple[str, ...] = ("F",), min_revenue: float = 1000.0) -> DataFrame:
    """Per line of fulfilled orders: order revenue, share, mean and ranks by line value.

    Totals and ranks are windows over one order, so the lines move once.
    """
    orders = load(spark, data_dir, "orders").where(F.col("o_orderstatus").isin(*statuses))
    items = load(spark, data_dir, "lineitem").select("l_orderkey", "l_extendedprice")
    joined = orders.select("o_orderkey", "o_orderdate", "o_orderstatus").join(items, F.col("o_orderkey") == F.col("l_orderkey")).drop("l_orderkey")
    # money is summed as exact decimals, so rounding half-cents does not depend on summation order
    price = F.col("l_extendedprice").cast("decimal(18,2)")
    order = Window.partitionBy("o_orderkey")
    revenue, mean = (F.round(f(price).over(order), 2).cast("double") for f in (F.sum, F.avg))
    kept = joined.withColumns({"order_revenue": revenue, "avg_revenue": mean}).where(F.col("order_revenue") > min_revenue)
    ranked = window_ranks(kept, ["o_orderkey"], "l_extendedprice", descending=True)
    out = ranked.withColumn("pct_revenue", F.when(F.col("order_revenue") != 0, F.col("l_extendedprice") / F.col("order_revenue")))
    return out.select(
        "o_orderkey", "o_orderdate", "o_orderstatus", "l_extendedprice", "order_revenue", "pct_revenue", "avg_revenue", "rnk", "dense_rnk", "percent_rnk", "rn"
    )


# All columns but the row number, whose order among tied lines is open.
ORDER_REVENUE_REPORT_RANKS_SQL = """
with j as (select o.o_orderkey, o.o_orderdate, o.o_orderstatus, l.l_extendedprice
           from orders o join lineitem l on o.o_orderkey = l.l_orderkey where o.o_orderstatus = 'F'),
c as (select o_orderkey, sum(round(l_extendedprice * 100)::bigint) as cents, count(l_extendedprice) as n from j group by o_orderkey),
t as (select o_orderkey, cents / 100.0 as order_revenue, ((2 * cents + n) // (2 * n)) / 100.0 as avg_revenue
      from c where cents > 100000)
select j.o_orderkey, j.o_orderdate, j.o_orderstatus, j.l_extendedprice, t.order_revenue,
  case when t.order_revenue <> 0 then j.l_extendedprice / t.order_revenue end as pct_revenue, t.avg_revenue,
  cast(rank() over w as integer) as rnk, cast(dense_rank() over w as integer) as dense_rnk, percent_rank() over w as percent_rnk
from j join t on j.o_orderkey = t.o_orderkey
window w as (partition by j.o_orderkey order by j.l_extendedprice desc)
"""


def largest_demand_lines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k by quantity: each task keeps its k best, so only k rows per task move."""
    lines = load(spark, data_dir, "demand_lines").where(F.col("quantity").isNotNull())
    return (
        lines.select("order_id", "line", "part_name", "quantity", "modified_date")
        .orderBy(F.desc("quantity"), F.asc("order_id"), F.asc("line"), F.desc_nulls_last("modified_date"))
        .limit(k)
    )


LARGEST_DEMAND_LINES_SQL = """
select order_id, line, part_name, quantity, modified_date from demand_lines where quantity is not null
order by quantity desc, order_id asc, line asc, modified_date desc nulls last limit 10
"""


def top_shipment_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the largest shipped quantity (ties by smaller id)."""
    acts = load(spark, data_dir, "demand_actuals").where(F.col("header_partcustomer_customer_id").isNotNull())
    totals = acts.groupBy(F.col("header_partcustomer_customer_id").alias("customer_id")).agg(F.sum("quantity").alias("total"))
    return totals.orderBy(F.desc_nulls_last("total"), F.asc("customer_id")).limit(k)


TOP_SHIPMENT_CUSTOMERS_SQL = """
select header_partcustomer_customer_id as customer_id, sum(quantity) as total
from demand_actuals where header_partcustomer_customer_id is not null
group by 1 order by total desc nulls last, customer_id asc limit 5
"""


def customer_shipment_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by shipped quantity within each site.

    Ranks run on the aggregated (site, customer) table.  Sites are few, so each
    is a hot group; :func:`spread_ranks` spreads a site over many tasks.
    """
    acts = load(spark, data_dir, "demand_actuals")
    totals = acts.groupBy(
        F.col("header_partcustomer_part_site").alias("site"), F.col("header_partcustomer_customer_id").alias("customer_id")
    ).agg(F.sum("quantity").alias("total"))
    ranked = spread_ranks(totals, ["site"], "total", descending=True)
    return ranked.select("site", "customer_id", "total", "rnk", "dense_rnk")


CUSTOMER_SHIPMENT_RANK_SQL = """
with t as (
  select header_partcustomer_part_site as site, header_partcustomer_customer_id as customer_id, sum(quantity) as total
  from demand_actuals group by 1, 2)
select site, customer_id, total,
  cast(rank() over (partition by site order by total desc nulls last) as integer) as rnk,
  cast(dense_rank() over (partition by site order by total desc nulls last) as integer) as dense_rnk
from t
"""


def global_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every demand line numbered 1..n in booking order."""
    lines = load(spark, data_dir, "demand_lines").select("order_id", "line", "u_booked_date", "modified_date")
    order = [F.asc_nulls_first(c) for c in ("u_booked_date", "order_id", "line", "modified_date")]
    numbered = global_row_numbers(lines, order)
    return numbered.select("row_no", "order_id", "line", "u_booked_date", "modified_date")


GLOBAL_LINE_NUMBERS_SQL = """
select row_number() over (order by u_booked_date asc nulls first, order_id asc nulls first, line asc nulls first,
                          modified_date asc nulls first) as row_no, order_id, line, u_booked_date, modified_date
from demand_lines
"""


def suppliers_of_parts(spark: SparkSession, data_dir: str, word: str = "green") -> DataFrame:
    """Suppliers of parts whose name mentions ``word``, through the part-supplier pairs of order lines."""
    parts = load(spark, data_dir, "part").where(F.col("p_name").contains(word)).select("p_partkey", "p_name")
    bridge = load(spark, data_dir, "lineitem").select("l_partkey", "l_suppkey")
    sup = load(spark, data_dir, "supplier").select("s_suppkey", "s_name")
    joined = relational.bridge_join(parts, bridge, sup, ("p_partkey", "l_partkey"), ("l_suppkey", "s_suppkey"))
    return joined.select("p_partkey", "p_name", "s_suppkey", "s_name")


SUPPLIERS_OF_PARTS_SQL = """
select p.p_partkey, p.p_name, s.s_suppkey, s.s_name
from part p
join (select distinct l_partkey, l_suppkey from lineitem) b on b.l_partkey = p.p_partkey
join supplier s on s.s_suppkey = b.l_suppkey
where contains(p.p_name, 'green')
"""


def order_lines_in_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line keys present in current demand and in shipment actuals."""
    lines = load(spark, data_dir, "demand_lines").select("order_id", "line")
    acts = load(spark, data_dir, "demand_actuals").select(F.col("u_order").alias("order_id"), F.col("u_line").alias("line"))
    # distinct first on both sides, so repeated keys collapse before the semi join's shuffle
    return lines.distinct().intersect(acts.distinct())


ORDER_LINES_IN_BOTH_SQL = """
select order_id, line from demand_lines intersect select u_order, u_line from demand_actuals
"""


def order_lines_without_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line keys of current demand with no shipment actual."""
    lines = load(spark, data_dir, "demand_lines").select("order_id", "line")
    acts = load(spark, data_dir, "demand_actuals").select(F.col("u_order").alias("order_id"), F.col("u_line").alias("line"))
    return lines.distinct().subtract(acts.distinct())


ORDER_LINES_WITHOUT_ACTUALS_SQL = """
select order_id, line from demand_lines except select u_order, u_line from demand_actuals
"""


def demand_vs_actual_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demanded against shipped quantity per order line, keys from either side."""
    lines = load(spark, data_dir, "demand_lines")
    acts = load(spark, data_dir, "demand_actuals")
    d = lines.groupBy("order_id", "line").agg(F.sum("quantity").alias("demand_qty"))
    a = acts.groupBy(F.col("u_order").alias("order_id"), F.col("u_line").alias("line")).agg(F.sum("quantity").alias("actual_qty"))
    return relational.full_compare(d, a, ["order_id", "line"]).select("order_id", "line", "demand_qty", "actual_qty")


DEMAND_VS_ACTUAL_QUANTITIES_SQL = """
with d as (select order_id, line, sum(quantity) as demand_qty from demand_lines group by 1, 2),
     a as (select u_order as order_id, u_line as line, sum(quantity) as actual_qty from demand_actuals group by 1, 2)
select coalesce(d.order_id, a.order_id) as order_id, coalesce(d.line, a.line) as line, d.demand_qty, a.actual_qty
from d full outer join a on d.order_id = a.order_id and d.line = a.line
"""


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers with no current demand line."""
    orders = load(spark, data_dir, "demand_orders")
    keys = load(spark, data_dir, "demand_lines").select("order_id", "order_type", "order_type_controlset").distinct()
    cond = (orders.id == keys.order_id) & (orders.type == keys.order_type) & (orders.type_controlset == keys.order_type_controlset)
    return orders.join(keys, cond, "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
select o.* from demand_orders o
where not exists (select 1 from demand_lines d where d.order_id = o.id and d.order_type = o.type
                  and d.order_type_controlset = o.type_controlset)
"""


def order_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and quantity of the lines of every order header; an order without lines has 0 and null."""
    orders = load(spark, data_dir, "demand_orders")
    key = ["order_id", "order_type", "order_type_controlset"]
    lines = load(spark, data_dir, "demand_lines").groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("quantity"))
    cond = (lines.order_id == orders.id) & (lines.order_type == orders.type) & (lines.order_type_controlset == orders.type_controlset)
    joined = lines.join(orders, cond, "right")
    return joined.select("id", "type", "type_controlset", F.coalesce("n", F.lit(0)).alias("n_lines"), "quantity")


ORDER_LINE_COUNTS_SQL = """
with l as (select order_id, order_type, order_type_controlset, count(*) as n, sum(quantity) as quantity
           from demand_lines group by 1, 2, 3)
select o.id, o.type, o.type_controlset, coalesce(l.n, 0) as n_lines, l.quantity
from l right join demand_orders o on l.order_id = o.id and l.order_type = o.type and l.order_type_controlset = o.type_controlset
"""


def quantity_by_part_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand lines and quantity per part family: the first two characters of the part name."""
    family = F.substring("part_name", 1, 2).alias("family")
    return load(spark, data_dir, "demand_lines").groupBy(family).agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("quantity"))


QUANTITY_BY_PART_FAMILY_SQL = """
select substring(part_name, 1, 2) as family, count(*) as n_lines, sum(quantity) as quantity from demand_lines group by 1
"""


def lines_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand lines whose order header exists."""
    lines = load(spark, data_dir, "demand_lines")
    orders = load(spark, data_dir, "demand_orders").select("id", "type", "type_controlset").distinct()
    cond = (lines.order_id == orders.id) & (lines.order_type == orders.type) & (lines.order_type_controlset == orders.type_controlset)
    return lines.join(orders, cond, "left_semi")


LINES_WITH_ORDERS_SQL = """
select d.* from demand_lines d
where exists (select 1 from demand_orders o where d.order_id = o.id and d.order_type = o.type
              and d.order_type_controlset = o.type_controlset)
"""


def lines_with_part_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand lines with part type and reference part, lines without a part kept."""
    lines = load(spark, data_dir, "demand_lines").select("order_id", "line", "part_name", "part_site", "modified_date")
    parts = load(spark, data_dir, "plan_parts")
    joined = lines.join(parts, (lines.part_name == parts.name) & (lines.part_site == parts.site), "left")
    return joined.select("order_id", "line", "part_name", "part_site", "modified_date", "type", "referencepart")


LINES_WITH_PART_MASTER_SQL = """
select d.order_id, d.line, d.part_name, d.part_site, d.modified_date, p.type, p.referencepart
from demand_lines d left join plan_parts p on d.part_name = p.name and d.part_site = p.site
"""


def actuals_with_one_current_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment actuals whose order line has exactly one current demand row."""
    acts = load(spark, data_dir, "demand_actuals")
    lines = load(spark, data_dir, "demand_lines")
    return relational.where_match_count(acts, lines, [("u_order", "order_id"), ("u_line", "line")], 1)


ACTUALS_WITH_ONE_CURRENT_LINE_SQL = """
select a.* from demand_actuals a
join (select order_id, line from demand_lines group by 1, 2 having count(*) = 1) c
  on c.order_id = a.u_order and c.line = a.u_line
"""


def order_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: quantity demanded by the latest version of its lines, quantity shipped, and the share filled.

    A line's latest version is its greatest modification time (null is oldest);
    among versions at that time the largest quantity counts.  Shipped quantity
    sums the order's shipment actuals.  ``fill_rate`` is null when nothing
    positive was demanded.  Both sides are pre-aggregated before the join.
    """
    lines = load(spark, data_dir, "demand_lines")
    acts = load(spark, data_dir, "demand_actuals")
    latest = lines.groupBy("order_id", "line").agg(F.max(F.struct("modified_date", "quantity")).alias("_v"))
    demanded = latest.groupBy("order_id").agg(F.sum("_v.quantity").alias("demand_qty"))
    shipped = acts.groupBy(F.col("u_order").alias("order_id")).agg(F.sum("quantity").alias("shipped_qty"))
    joined = demanded.join(shipped, "order_id", "left")
    return joined.withColumn(
        "fill_rate", F.when(F.col("demand_qty") > 0, F.coalesce(F.col("shipped_qty"), F.lit(0.0)) / F.col("demand_qty"))
    )


ORDER_FILL_RATE_SQL = """
with v as (select order_id, line, max(modified_date) as m from demand_lines group by 1, 2),
l as (select d.order_id, d.line, max(d.quantity) as q
      from demand_lines d join v on d.order_id = v.order_id and d.line = v.line
       and (d.modified_date = v.m or (v.m is null and d.modified_date is null))
      group by 1, 2),
dq as (select order_id, sum(q) as demand_qty from l group by 1),
sq as (select u_order as order_id, sum(quantity) as shipped_qty from demand_actuals group by 1)
select dq.order_id, dq.demand_qty, sq.shipped_qty,
       case when dq.demand_qty > 0 then coalesce(sq.shipped_qty, 0) / dq.demand_qty end as fill_rate
from dq left join sq on dq.order_id = sq.order_id
"""


def high_value_customers_sql(spark: SparkSession, data_dir: str, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """The same report written in Spark SQL over DataFrame arguments (no temporary views)."""
    return spark.sql(
        "SELECT c.c_custkey, c.c_name, t.total "
        "FROM (SELECT o_custkey, sum(o_totalprice) AS total FROM {orders} GROUP BY o_custkey) t "
        "JOIN {customer} c ON c.c_custkey = t.o_custkey WHERE t.total >= {threshold}",
        orders=load(spark, data_dir, "orders"),
        customer=load(spark, data_dir, "customer"),
        threshold=threshold,
    )
