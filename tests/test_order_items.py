"""Order status, item master, requirements and layout jobs: against SQL on the tables, and on small made-up rows."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.plans import item_master, link_updates, linking, order_status
from orderflow.session import load
from orderflow.sources.layouts import LayoutDifference, merge_extracts
from orderflow.streaming import item_sales, sales_stream
from tests.compare import assert_same_rows, duckdb_rows, norm, spark_rows

PAIRS = [
    (order_status.order_followup_report, order_status.ORDER_FOLLOWUP_REPORT_SQL),
    (order_status.sales_order_report, order_status.SALES_ORDER_REPORT_SQL),
    (order_status.backlog_by_month, order_status.BACKLOG_BY_MONTH_SQL),
    (item_master.product_master_export, item_master.PRODUCT_MASTER_EXPORT_SQL),
    (item_master.part_name_repairs, item_master.PART_NAME_REPAIRS_SQL),
    (item_master.items_ordered_together, item_master.ITEMS_ORDERED_TOGETHER_SQL),
    (item_sales.stream_item_sales, item_sales.STREAM_ITEM_SALES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def utc(*day):
    return dt.datetime(*day, tzinfo=dt.timezone.utc)


def test_backlog_moves_by_month(spark):
    rows = [
        ("a", "1", utc(2025, 1, 1), "S", 5.0, "Open", utc(2025, 9, 30, 23), utc(2025, 11, 1)),
        ("a", "2", utc(2025, 1, 1), "S", 2.0, None, utc(2025, 11, 5), utc(2025, 10, 1)),  # shipped before it was booked
        ("a", "3", utc(2025, 1, 1), "S", None, " open", utc(2025, 11, 5), None),
        ("a", "4", utc(2025, 1, 1), "S", 9.0, " Historical ", utc(2025, 11, 5), None),  # left at an unknown time
        ("b", "1", None, "S", 9.0, "Open", utc(2025, 11, 5), None), ("b", "1", None, "S", None, "Open", utc(2025, 11, 5), None),  # two latest versions
        ("b", "2", utc(2025, 2, 1), None, -4.0, "Open", utc(2025, 12, 5), None), ("b", "2", utc(2025, 2, 1), None, -4.0, "Open", utc(2025, 12, 5), None),
        ("b", "2", None, "S", 7.0, "Open", utc(2025, 12, 5), None),
    ]
    columns = "order_id string, line string, modified_date timestamp, part_site string, quantity double, status string, u_booked_date timestamp, u_actual_ship_date timestamp"
    found = {tuple(r) for r in order_status.backlog_by_month_of(spark.createDataFrame(rows, columns)).collect()}
    assert found == {
        ("S", "2025-09", 0.0, 5.0, 0.0, 5.0, 1), ("S", "2025-10", 5.0, 0.0, 0.0, 5.0, 1), ("S", "2025-11", 5.0, 2.0, 7.0, 0.0, 1), ("S", "2025-12", 0.0, 0.0, 0.0, 0.0, 1),
        (None, "2025-12", 0.0, -4.0, 0.0, -4.0, 1),
    }


def test_ambiguous_part_names_stay(spark):
    lines = spark.createDataFrame([("ab\t", 1), ("ab\t", 1), ("CD", 2), ("cd ", 3), ("e f", 4), (None, 5)], "part_name string, n int")
    parts = spark.createDataFrame([("AB",), ("AB",), ("CD",), ("cD",), ("ef",)], "name string")
    repairs = item_master.part_name_repairs_of(lines, parts)
    assert {tuple(r) for r in repairs.collect()} == {("ab\t", "AB", 1, 2), ("cd ", None, 2, 1), ("e f", None, 0, 1)}
    repaired = item_master.with_repaired_names(lines, repairs)
    assert sorted(spark_rows(repaired), key=str) == sorted([("AB", 1), ("AB", 1), ("CD", 2), ("cd ", 3), ("e f", 4), (None, 5)], key=str)
    assert item_master.part_name_repairs_of(repaired, parts).where("repaired_name is not null").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requirements_and_refreshed_links(spark, folder, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tables = {t: load(spark, data_dir, t) for t in linking.LINKING_TABLES}
    whole = linking.LinkingRun(tables, keep=linking.LinkingRun.written(spark))
    links = set(spark_rows(whole.orderspli))

    needed = link_updates.component_requirements_of(whole.orderspli, load(spark, data_dir, "plan_bom"), whole.sliorders)
    frames = {"orderspli": whole.orderspli.toPandas(), "sliorders": whole.sliorders.select("order_id", "part_name", "quantity").toPandas()}
    expected = {tuple(norm(x) for x in r) for r in duckdb_rows(data_dir, link_updates.COMPONENT_REQUIREMENTS_SQL, frames)}
    assert expected and set(spark_rows(needed)) == expected

    since, audit = utc(2025, 6, 1), str(tmp_path / "audit")
    late = F.coalesce(F.col("modified_date") >= F.lit(since), F.lit(False))
    first, _ = linking.run_order_linking(spark, tables | {"demand_lines": tables["demand_lines"].where(~late)}, audit)
    assert set(spark_rows(first.orderspli)) != links
    second = link_updates.refresh_links(tables, first.orderspli, since, audit)
    changed = {r[0] for r in tables["demand_lines"].where(late).select("order_id").collect()}
    assert sorted(spark_rows(second), key=str) == sorted(((*r, r[0] in changed) for r in links), key=str)
    again = link_updates.refresh_links(tables, second, since, audit)
    assert set(spark_rows(again)) == set(spark_rows(second))
    assert spark.read.parquet(audit).count() == 15


def test_requirements_are_added_up_where_the_links_of_an_order_are(spark, tmp_path):
    links = spark.createDataFrame([("o1", "p1", 2.0), ("o1", "p2", 3.0), ("o1", "p3", 0.0), ("o2", "p1", 1.0), ("o3", "p4", None), (None, "p2", 1.0)], "orderid string, pliid string, pliqty double")
    bom = spark.createDataFrame([("p1", "a", 1.0), ("p1", "a", 1.0), ("p1", "b", 2.0), ("p2", "b", 0.5), ("p2", "c", None), ("p3", "d", 1.0), ("p4", "a", 1.0)], "pli string, sli string, qty_per double")
    lines = spark.createDataFrame([("o1", "a", 4.0), ("o1", "a", None), ("o1", "d", 9.0), ("o1", None, 9.0), ("o2", "b", None), ("o4", "a", 1.0), (None, "b", 9.0)], "order_id string, part_name string, quantity double")
    bom.write.parquet(str(tmp_path / "bom"))
    needed = link_updates.component_requirements_of(links, spark.read.parquet(str(tmp_path / "bom")), lines)
    # the many rows of orders and their sales items must not move
    assert "hashpartitioning(orderid#" in (plan := needed._jdf.queryExecution().executedPlan().toString())
    assert not re.search(r"hashpartitioning\(orderid#\d+, sli#", plan)
    assert {(*r[:4], tuple(r[4])) for r in needed.collect()} == {
        ("o1", "a", 2.0, 4.0, ("p1",)), ("o1", "b", 5.5, 0.0, ("p1", "p2")), ("o2", "a", 1.0, 0.0, ("p1",)), ("o2", "b", 2.0, 0.0, ("p1",)), (None, "b", 0.5, 0.0, ("p2",)),
    }


def test_extracts_of_other_layouts(spark):
    layout = StructType.fromDDL("id string, amount double, site string")
    old = spark.createDataFrame([("2.5", "a"), (None, "")], "AMOUNT string, Id string")
    new = spark.createDataFrame([("x", "S", None, 1.0)], "note string, site string, id string, amount double")
    rows, differences = merge_extracts({1: old, 2: new}, layout)
    assert {tuple(r) for r in rows.collect()} == {("a", 2.5, None, 1), ("", None, None, 1), (None, 1.0, "S", 2)}
    assert differences == {1: LayoutDifference(["site"], []), 2: LayoutDifference([], ["note"])}


def test_item_sales_over_many_batches_and_a_restart(spark, tmp_path):
    # messages made up for the test: each third sale comes again 7 messages later, on another day and at another price; some lack an amount
    src, base = str(tmp_path / "in"), str(tmp_path / "out")
    sales = [(k - 7 if k % 3 == 2 else k, k % 4 or None, None if k % 10 == 9 else float(k), k // 9) for k in range(80)]
    rows = [("sales-csv", 0, k, f"{sale},1,{item or ''},{'' if amount is None else amount}", utc(2025, 1, 1 + day)) for k, (sale, item, amount, day) in enumerate(sales)]
    schema = "topic string, partition int, offset long, value string, ts timestamp"

    def arrive(parts):
        for part in parts:
            spark.createDataFrame(rows[10 * part : 10 * part + 10], schema).coalesce(1).write.mode("append").parquet(src)
        for query in item_sales.start_item_sales(sales_stream.stream_files(spark, src, StructType.fromDDL(schema), max_files=1), base, snapshot_every=2):
            query.awaitTermination()

    arrive(range(5))
    arrive(range(5, 8))
    first, want = {}, {}
    for sale, item, amount, day in sales:
        if amount is not None:
            first.setdefault(sale, (item, amount, day))
    for item, amount, day in first.values():
        n, total = want.get((utc(2025, 1, 1 + day).date(), item), (0, 0.0))
        want[utc(2025, 1, 1 + day).date(), item] = (n + 1, total + amount)
    got = {(r["day"], r["itemId"]): (r["sales"], r["amount"]) for r in item_sales.read_item_sales(spark, base).collect()}
    assert got == want
    assert [r[0] for r in spark.read.parquet(f"{base}/rejected").orderBy("offset").select("offset").collect()] == list(range(9, 80, 10))
