"""Physical plans: filters and columns reach the scan, built-in expressions
stay in the JVM, and whole-table rankings avoid a single-task window."""

import os

from orderflow.plans import line_features, linking, reports, sales


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_scan_reads_only_needed_columns(spark):
    p = plan(reports.high_value_customers(spark, data()))
    assert "ReadSchema: struct<o_custkey:bigint,o_totalprice:double>" in p


def test_filters_reach_the_scan(spark):
    p = plan(linking.current_order_lines(spark, data()))
    assert "EqualTo(business_unit_id,APPLICATION)" in p
    assert "EqualTo(code_list,schedule_line_category)" in p
    p = plan(line_features.local_ship_times(spark, data()))
    assert "IsNotNull(u_actual_ship_date)" in p


def test_column_work_stays_in_the_jvm(spark):
    for job in (line_features.shipped_line_flags, line_features.normalize_order_codes, line_features.color_keywords, sales.sale_discounts_and_tiers):
        p = plan(job(spark, data()))
        assert "EvalPython" not in p and "PythonUDF" not in p, job.__name__


def test_top_k_keeps_k_rows_per_task(spark):
    assert "TakeOrderedAndProject" in plan(reports.largest_demand_lines(spark, data()))


def test_rankings_avoid_one_task_windows(spark):
    assert "Window" not in plan(sales.second_highest_sale_per_customer(spark, data()))
    p = plan(reports.global_line_numbers(spark, data()))
    # the only window runs over the per-partition counts, on the broadcast side
    assert p.count("Window [") == 1 and "BroadcastExchange" in p


def test_latest_versions_pre_aggregate(spark):
    from orderflow.plans import table_versions

    p = plan(table_versions.latest_line_versions(spark, data()))
    assert "partial_max" in p
