"""Report, feature and table-version jobs against their SQL statements, on the
regular tables and on the small odd copy (nulls, repeats, repeated keys)."""

import pytest

from orderflow.plans import line_features, reports, table_versions
from tests.compare import assert_same_rows

PAIRS = [
    (reports.high_value_customers, reports.HIGH_VALUE_CUSTOMERS_SQL),
    (reports.lines_per_sales_item, reports.LINES_PER_SALES_ITEM_SQL),
    (reports.quantity_stats_by_site, reports.QUANTITY_STATS_BY_SITE_SQL),
    (reports.customers_per_sales_item, reports.CUSTOMERS_PER_SALES_ITEM_SQL),
    (reports.order_sales_items, reports.ORDER_SALES_ITEMS_SQL),
    (reports.busy_sales_items, reports.BUSY_SALES_ITEMS_SQL),
    (reports.shipped_quantity_pivot, reports.SHIPPED_QUANTITY_PIVOT_SQL),
    (reports.quantity_summary, reports.QUANTITY_SUMMARY_SQL),
    (reports.smallest_line_per_order, reports.SMALLEST_LINE_PER_ORDER_SQL),
    (reports.word_count, reports.WORD_COUNT_SQL),
    (reports.count_rows_with_nulls, reports.COUNT_ROWS_WITH_NULLS_SQL),
    (reports.distinct_customer_sites, reports.DISTINCT_CUSTOMER_SITES_SQL),
    (reports.encode_order_json, reports.ENCODE_ORDER_JSON_SQL),
    (reports.order_alias_sets, reports.ORDER_ALIAS_SETS_SQL),
    (reports.explode_order_aliases, reports.EXPLODE_ORDER_ALIASES_SQL),
    (reports.top_shipment_customers, reports.TOP_SHIPMENT_CUSTOMERS_SQL),
    (reports.customer_shipment_rank, reports.CUSTOMER_SHIPMENT_RANK_SQL),
    (reports.suppliers_of_parts, reports.SUPPLIERS_OF_PARTS_SQL),
    (reports.order_lines_in_both, reports.ORDER_LINES_IN_BOTH_SQL),
    (reports.order_lines_without_actuals, reports.ORDER_LINES_WITHOUT_ACTUALS_SQL),
    (reports.demand_vs_actual_quantities, reports.DEMAND_VS_ACTUAL_QUANTITIES_SQL),
    (reports.orders_without_lines, reports.ORDERS_WITHOUT_LINES_SQL),
    (reports.lines_with_orders, reports.LINES_WITH_ORDERS_SQL),
    (reports.lines_with_part_master, reports.LINES_WITH_PART_MASTER_SQL),
    (reports.actuals_with_one_current_line, reports.ACTUALS_WITH_ONE_CURRENT_LINE_SQL),
    (line_features.cast_line_fields, line_features.CAST_LINE_FIELDS_SQL),
    (line_features.clean_line_nulls, line_features.CLEAN_LINE_NULLS_SQL),
    (line_features.shipped_line_flags, line_features.SHIPPED_LINE_FLAGS_SQL),
    (line_features.normalize_order_codes, line_features.NORMALIZE_ORDER_CODES_SQL),
    (line_features.line_quantity_map, line_features.LINE_QUANTITY_MAP_SQL),
    (line_features.color_keywords, line_features.COLOR_KEYWORDS_SQL),
    (line_features.parse_actual_ship_dates, line_features.PARSE_ACTUAL_SHIP_DATES_SQL),
    (line_features.order_date_features, line_features.ORDER_DATE_FEATURES_SQL),
    (line_features.recent_demand_lines, line_features.RECENT_DEMAND_LINES_SQL),
    (line_features.local_ship_times, line_features.LOCAL_SHIP_TIMES_SQL),
    (line_features.workorder_tokens, line_features.WORKORDER_TOKENS_SQL),
    (table_versions.delete_blocked_order_lines, table_versions.DELETE_BLOCKED_ORDER_LINES_SQL),
    (table_versions.default_rule_status, table_versions.DEFAULT_RULE_STATUS_SQL),
    (table_versions.split_business_units, table_versions.SPLIT_BUSINESS_UNITS_SQL),
    (reports.order_line_counts, reports.ORDER_LINE_COUNTS_SQL),
    (reports.quantity_by_part_family, reports.QUANTITY_BY_PART_FAMILY_SQL),
    (line_features.line_quantity_rows, line_features.LINE_QUANTITY_ROWS_SQL),
    (reports.order_fill_rate, reports.ORDER_FILL_RATE_SQL),
    (reports.global_line_numbers, reports.GLOBAL_LINE_NUMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = job(spark, data_dir)
    if job is reports.global_line_numbers:
        # tied rows may take their numbers in any order: compare the numbering and the row multiset
        rows = df.collect()
        assert sorted(r.row_no for r in rows) == list(range(1, len(rows) + 1))
        df = df.drop("row_no")
        sql = "select order_id, line, u_booked_date, modified_date from demand_lines"
    assert_same_rows(df, data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_revenue_report(spark, folder):
    import os

    from pyspark.sql import functions as F

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = reports.order_revenue_report(spark, data_dir)
    per_order = df.groupBy("o_orderkey").agg(F.sort_array(F.collect_list("rn")).alias("rns"), F.count(F.lit(1)).alias("n"))
    assert per_order.where(F.col("rns") != F.sequence(F.lit(1), F.col("n").cast("int"))).count() == 0
    assert_same_rows(df.drop("rn"), data_dir, reports.ORDER_REVENUE_REPORT_RANKS_SQL)
