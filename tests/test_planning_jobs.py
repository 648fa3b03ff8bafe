"""Ledger, change log, delivery, forecast, exclusion and quality jobs: against SQL on the tables, and on small made-up rows."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from orderflow.operators.aggregates import percentiles_by_count
from orderflow.plans import delivery, line_changes, line_exclusions, linking, master_quality, sales_ledger
from orderflow.session import load, load_many, written
from orderflow.sources.documents import read_order_documents
from tests.compare import assert_same_rows, duckdb_rows, norm, spark_rows

PAIRS = [
    (sales_ledger.sales_ledger, sales_ledger.SALES_LEDGER_SQL),
    (sales_ledger.monthly_customer_statements, sales_ledger.MONTHLY_CUSTOMER_STATEMENTS_SQL),
    (line_changes.order_line_changes, line_changes.ORDER_LINE_CHANGES_SQL),
    (delivery.on_time_delivery, delivery.ON_TIME_DELIVERY_SQL),
    (delivery.item_demand_forecast, delivery.ITEM_DEMAND_FORECAST_SQL),
    (master_quality.planning_master_quality, master_quality.PLANNING_MASTER_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_ledger_takes_each_sale_once_and_keeps_bad_messages(spark):
    # messages made up for the test
    values = [
        ("sales-csv", 5, "1, 10 ,3,20.5"), ("sales-json", 2, '{"transactionId": " 1 ", "customerId": 11, "amountPaid": 7}'), ("sales-csv", 1, "1,10,3,"),
        ("sales-csv", 6, "x,1,1,1"), ("sales-csv", 7, "Count,4"), ("sales-csv", 8, "transactionId,customerId"), ("sales-json", 9, '{"transactionId": "4"'),
        ("sales-json", 10, "{}"), ("other", 11, "8,8,8,8"), ("sales-csv", 12, "2,,,3"),
    ]
    messages = spark.createDataFrame([(t, 0, o, v) for t, o, v in values], "topic string, partition int, offset long, value string").withColumn("ts", F.timestamp_seconds("offset"))
    customers = spark.createDataFrame([(11, "Ann")], "c_custkey long, c_name string")
    ledger, rejected = sales_ledger.ledger_of(messages, customers)
    sales = {r["transactionId"]: (r["offset"], r["customerId"], r["customer_name"], r["amountPaid"]) for r in ledger.collect()}
    assert sales == {1: (2, 11, "Ann", 7.0), 2: (12, None, None, 3.0)}
    reasons = {r["offset"]: r["problem"] for r in rejected.collect()}
    assert reasons == {1: "no amount", 6: "no transaction id", 9: "not a JSON object", 10: "no transaction id, no amount"}


def test_discount_rule_works_in_sql_text(spark):
    sales_ledger.define_discount(spark)
    row = spark.sql("SELECT discount_granted(1999.0D) a, discount_granted(2000.0D) b, discount_granted(NULL) c").first()
    assert tuple(row) == (pytest.approx(199.9), 400.0, None)
    plan = spark.sql("SELECT discount_granted(id) FROM range(9)")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_changes_between_versions(spark):
    day = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 6)]
    rows = [
        ("a", day[2], "x", 1.0), ("a", day[0], "x", None), ("a", day[0], "x", None), ("a", day[3], None, -0.001), ("a", day[4], None, 0.0),
        ("b", day[1], "x", 1.0), ("b", day[1], "y", 1.0), ("b", day[2], "z", 1.0),  # two versions at one time
        ("c", None, "x", 1.0), ("c", day[1], "y", 1.0),  # one version without a time
        ("d", None, "x", 1.0), ("d", None, "x", 1.0),  # a single version, twice
    ]
    df = spark.createDataFrame(rows, "k string, at timestamp, name string, amount double")
    changes, ambiguous = line_changes.version_changes(df, ["k"], "at")
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = {(r["k"], r["changed_at"].day, r["field"], r["old_value"], r["new_value"]) for r in changes.collect()}
    assert found == {("a", 3, "amount", None, "1.00"), ("a", 4, "name", "x", None), ("a", 4, "amount", "1.00", "0.00"), ("a", 5, "amount", "0.00", "0.00")}
    assert sorted((r["k"], r["name"]) for r in ambiguous.collect()) == [("b", "x"), ("b", "y"), ("b", "z"), ("c", "x"), ("c", "y")]


def test_versions_are_shuffled_once_for_both_results(spark):
    day = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 3)]
    rows = [("a", day[0], "x", 1.0), ("a", day[1], "y", 1.0), ("b", None, None, None), ("b", day[0], "x", 1.0), (None, day[0], "x", None), (None, day[1], "x", 2.0), ("c", None, None, None)]
    compared = []

    def keep(found):
        compared.append(found._jdf.queryExecution().executedPlan().toString())
        return written(found, "versions")

    changes, ambiguous = line_changes.version_changes(spark.createDataFrame(rows, "k string, at timestamp, name string, amount double"), ["k"], "at", keep)
    (plan,) = compared
    # plans are printed from the last step to the first: rows are copied into _row after the shuffle
    assert plan.count("Exchange") == 1 and "AS _row" not in plan[plan.index("Exchange") :]
    assert all("Exchange" not in result._jdf.queryExecution().executedPlan().toString() for result in (changes, ambiguous))
    assert {tuple(r)[:1] + tuple(r)[2:] for r in changes.collect()} == {("a", "name", "x", "y"), (None, "amount", None, "2.00")}
    assert sorted((r["k"], r["at"] is None, r["name"], r["amount"]) for r in ambiguous.collect()) == [("b", False, "x", 1.0), ("b", True, None, None)]


def test_percentiles_match_sorted_values(spark):
    rng = random.Random(2)
    groups = {g: [rng.randrange(-5, 9) for _ in range(n)] for g, n in (("a", 1), ("b", 2), ("c", 37), (None, 10))}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v int")
    shares = {"half": (1, 2), "most": (9, 10), "all": (1, 1)}
    for row in percentiles_by_count(df, ["g"], "v", shares, F.sum("n").alias("rows")).collect():
        values = sorted(groups[row["g"]])
        expected = [next(v for k, v in enumerate(values, 1) if k * below >= len(values) * share) for share, below in shares.values()]
        assert [row[name] for name in shares] == expected and row["rows"] == len(values)


def test_forecast_counts_months_without_shipments(spark):
    rows = [("AB1", "8/3/2025", 30.0), ("AB1", "11/30/2025", 6.0), ("AB1", "11/1/2025", None), ("AB2", "12/31/2025", -4.0), ("AB3", "1/1/2026", 9.0), (None, "8/3/2025", 1.0), ("AB4", "N/A", 2.0)]
    found = delivery.item_demand_forecast_of(spark.createDataFrame(rows, "header_partcustomer_part_name string, date string, quantity double")).collect()
    # AB1 by month from August: 30, 0, 0, 6, 0; forecasts of the last two: 10 and 2
    assert {tuple(r) for r in found} == {("AB1", "AB", 5, 2.0, 1.0, 3.0), ("AB2", "AB", 1, 0.0, 0.0, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_line_is_either_linked_or_excluded(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    names = ("demand_lines", "demand_orders", "plan_parts", "reference_parts", "code_values", "salesitem_versions", "product_hierarchy")
    lines, *masters = load_many(spark, data_dir, *names)
    numbered = lines.withColumn("u_ponumber", F.monotonically_increasing_id().cast("string"))
    linked = {r[0] for r in linking.current_order_lines_of(numbered, *masters).select("u_ponumber").collect()}
    excluded = [r[0] for r in line_exclusions.excluded_order_lines_of(numbered.withColumn("line", F.col("u_ponumber")), *masters).select("line").collect()]
    assert len(excluded) == len(set(excluded)) and not linked & set(excluded)
    assert len(linked) + len(excluded) == lines.count()
    reasons = {tuple(norm(x) for x in r) for r in duckdb_rows(data_dir, line_exclusions.EXCLUDED_ORDER_LINES_REASONS_SQL)}
    assert set(spark_rows(line_exclusions.excluded_order_lines(spark, data_dir))) <= reasons


def test_checks_without_failures_or_rows_still_appear(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables = {t: load(spark, data_dir, t) for t in ("plan_parts", "reference_parts", "salesitem_versions", "product_hierarchy", "item_aliases", "linking_rules", "plan_bom")}
    counts, failures = master_quality.master_quality_of(tables)
    expected = {(r["table_name"], r["check_name"]): r["failed"] for r in counts.collect()}
    kept = {(r["table_name"], r["check_name"]): r["count"] for r in failures.groupBy("table_name", "check_name").count().collect()}
    assert len(expected) == 10 and kept == {k: n for k, n in expected.items() if n}
    assert "qty_per" in json.loads(failures.where("check_name = 'bad_quantity'").first()["row"])
    none, _ = master_quality.master_quality_of({t: df.limit(0) for t, df in tables.items()})
    assert {(r["checked"], r["failed"]) for r in none.collect()} == {(0, 0)} and none.count() == 10


def test_nested_documents_over_many_text_lines(spark, tmp_path):
    lines = [{"line": "10", "part_name": None, "quantity": 2.5, "promiseddate": "2025-03-01T10:00:00.000001Z"}, {"line": "20"}]
    docs = [{"id": "A", "type": "t", "customer": {"customer_id": "C1"}, "lines": lines}, {"lines": [], "id": "B"}, {"id": "C", "customer": None}]
    (tmp_path / "two.json").write_text(json.dumps(docs[:2], indent=2))
    (tmp_path / "one.json").write_text(json.dumps(docs[2], indent=4))
    found = read_order_documents(spark, str(tmp_path)).orderBy("id", "line").collect()
    assert [(r["id"], r["customer_id"], r["line"], r["quantity"]) for r in found] == [("A", "C1", "10", 2.5), ("A", "C1", "20", None), ("B", None, None, None), ("C", None, None, None)]
    assert found[0]["promiseddate"].microsecond == 1
