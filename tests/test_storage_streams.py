"""Round trips through files and catalog tables return exactly their input,
and every stream ends equal to the same computation over the table at once."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.plans import linking, sales, storage
from orderflow.session import load
from orderflow.streaming import sales_stream
from tests.compare import spark_rows

FOLDERS = ["sf0.01", "odd"]


def data(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def same_multiset(a, b, blank_is_null=False):
    def rows(df):
        out = spark_rows(df)
        if blank_is_null:
            out = [tuple(None if v == "" else v for v in r) for r in out]
        return Counter(out)

    ra, rb = rows(a), rows(b.select(*a.columns))
    assert ra == rb, (list((ra - rb).elements())[:3], list((rb - ra).elements())[:3])


@pytest.mark.parametrize("folder", FOLDERS)
def test_columnar_round_trip(spark, folder):
    lines = load(spark, data(folder), "demand_lines")
    same_multiset(lines, storage.columnar_round_trip(spark, data(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_export_round_trip(spark, folder):
    current = linking.current_order_lines(spark, data(folder)).select(*storage.EXPORT_COLUMNS)
    same_multiset(current, storage.export_order_lines_json(spark, data(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_xml_round_trip(spark, folder):
    orders = load(spark, data(folder), "demand_orders")
    same_multiset(orders, storage.xml_round_trip_orders(spark, data(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_partitioned_and_bucketed_tables(spark, folder):
    acts = load(spark, data(folder), "demand_actuals")
    same_multiset(acts, storage.save_partitioned_actuals(spark, data(folder)))
    lines = load(spark, data(folder), "demand_lines")
    same_multiset(lines, storage.bucket_order_lines(spark, data(folder), table=f"bucketed_{folder.replace('.', '_')}"))
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED bucketed_{folder.replace('.', '_')}").collect()
    assert any(r.col_name == "Num Buckets" and r.data_type.strip() == "16" for r in detail)


def test_cache_planning_tables_counts(spark):
    got = {r.tablename: r.rows for r in storage.cache_planning_tables(spark, data("odd")).collect()}
    for name in linking.LINKING_TABLES:
        assert got[name] == load(spark, data("odd"), name).count()
    assert not spark.catalog.tableExists("demand_lines")


@pytest.mark.parametrize("folder", FOLDERS)
def test_running_totals_stream_equals_batch(spark, folder):
    streamed = sales_stream.stream_running_totals(spark, data(folder))
    batch = sales_stream.running_totals(sales_stream.sale_amounts(load(spark, data(folder), "sale_messages")))
    batch = batch.select("customerId", "total", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("avg"))
    same_multiset(batch, streamed)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_and_raw_line_streams_equal_batch(spark, folder):
    msgs = load(spark, data(folder), "sale_messages")
    same_multiset(sales_stream.decoded_json_messages(msgs), sales_stream.stream_decode_json(spark, data(folder)))
    raw = msgs.where(F.col("topic") == sales.CSV_TOPIC).select("value")
    same_multiset(raw, sales_stream.stream_raw_lines_to_files(spark, data(folder)))


def test_running_totals_restart_neither_loses_nor_repeats(spark, tmp_path):
    """Two arrivals of message files with a restart between them, against one batch pass."""
    schema = "topic string, partition int, offset bigint, msg_key string, value string, ts timestamp"
    # made-up messages for the test: CSV sales lines, a header, a short line and a bad amount
    first = [("sales-csv", 0, i, "k", f"{i},c{i % 3},1,{i}.5", None) for i in range(10)]
    second = [
        ("sales-csv", 0, 10, None, "transactionId,customerId,itemId,amountPaid", None),
        ("sales-csv", 0, 11, None, "short", None),
        ("sales-csv", 0, 12, None, "12,c1,1, 7 ", None),
        ("sales-csv", 0, 13, None, "13,c2,1,x", None),
        ("sales-json", 0, 14, None, '{"customerId": 1}', None),
    ]
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(src + "/a")
    stream = lambda: sales_stream.stream_files(spark, src + "/*", spark.createDataFrame([], schema).schema)
    sales_stream.start_running_totals(stream(), table, ckpt).awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(src + "/b")
    sales_stream.start_running_totals(stream(), table, ckpt).awaitTermination()
    sales_stream.start_running_totals(stream(), table, ckpt).awaitTermination()
    got = sales_stream.read_totals(spark, table)
    complete_table, complete_ckpt = str(tmp_path / "table_c"), str(tmp_path / "ckpt_c")
    sales_stream.start_running_totals(stream(), complete_table, complete_ckpt, mode="complete").awaitTermination()
    same_multiset(got, sales_stream.read_totals(spark, complete_table))
    every = spark.createDataFrame(first + second, schema)
    want = sales_stream.running_totals(sales_stream.sale_amounts(every))
    want = want.select("customerId", "total", F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("avg"))
    same_multiset(want, got)
    assert {r.customerId: r.total for r in got.collect()}["c1"] == 1.5 + 4.5 + 7.5 + 7.0


def test_raw_line_archive_restart_neither_loses_nor_repeats(spark, tmp_path):
    """Lines arriving in two files with a stop and restart in between, read back once each."""
    schema = "topic string, partition int, offset bigint, msg_key string, value string, ts timestamp"
    # made-up messages for the test, including a quoted field, spaces and an empty payload
    first = [("sales-csv", 0, i, None, f"{i},7,1,{i}.25", None) for i in range(6)]
    second = [
        ("sales-csv", 0, 6, None, ' 6 ,"x,y", 1 ,2 ', None),
        ("sales-csv", 0, 7, None, "", None),
        ("sales-json", 0, 8, None, '{"a": 1}', None),
        ("sales-csv", 0, 9, None, "0,7,1,0.25", None),
    ]
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    empty_schema = spark.createDataFrame([], schema).schema

    def run_once():
        lines = sales_stream.stream_files(spark, src + "/*", empty_schema).where(F.col("topic") == "sales-csv").select("value")
        q = sales_stream.start_file_sink(
            lines, out, ckpt, fmt="csv", header="false", quoteAll="true", escape='"',
            ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        )
        q.awaitTermination()

    spark.createDataFrame(first, schema).coalesce(1).write.parquet(src + "/a")
    run_once()
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(src + "/b")
    run_once()
    run_once()
    from orderflow.sources.files import read_text_lines_csv

    got = Counter(r.value for r in read_text_lines_csv(spark, out).collect())
    want = Counter(r[4] for r in first + second if r[0] == "sales-csv")
    assert got == want


def test_message_stream_reads_a_folder_of_part_files(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/sale_messages.parquet")
    log.repartition(5).write.parquet(str(tmp_path / "sale_messages.parquet"))
    want, got = ({r.customerId: r.total for r in sales_stream.stream_running_totals(spark, d).collect()} for d in (sf001, str(tmp_path)))
    assert got == pytest.approx(want)


def test_bucketed_write_bounds_the_number_of_files(spark):
    from orderflow.sources import catalog

    name = "bucketed_from_many_tasks"
    catalog.save_bucketed(spark.range(2000, numPartitions=20).selectExpr("id", "id % 3 as part"), name, 4, ["id"], ["part"])
    assert len(spark.table(name).inputFiles()) <= 12
    catalog.drop_table(spark, name)


def test_empty_and_missing_partition_text_stay_apart(spark):
    from orderflow.sources import catalog

    rows = spark.createDataFrame([(k, u) for k, u in enumerate(["", None, "~", "~~x", "A B", "", "é/1"])], "id long, unit string")
    for save in (catalog.save_table, lambda df, name, partition_by: catalog.save_bucketed(df, name, 2, ["id"], partition_by)):
        save(catalog.mark_empty(rows, ["unit"]), "units_with_gaps", partition_by=["unit"])
        same_multiset(rows, catalog.restore_empty(spark.table("units_with_gaps"), ["unit"]).select("id", "unit"))
        catalog.drop_table(spark, "units_with_gaps")


def test_partition_inserts_bound_the_number_of_files(spark):
    from orderflow.sources import catalog

    catalog.create_table(spark, "months_from_many_tasks", "id bigint, month string", ["month"])
    catalog.insert_dynamic_partitions(spark.range(2000, numPartitions=20).selectExpr("id", "concat('m', id % 3)"), "months_from_many_tasks")
    catalog.insert_dynamic_partitions(spark.range(5).selectExpr("id", "'m0'"), "months_from_many_tasks")
    table = spark.table("months_from_many_tasks")
    assert len(table.inputFiles()) <= 3 and table.where("month = 'm0'").count() == 5 and table.count() == 5 + 667 + 666
    catalog.drop_table(spark, "months_from_many_tasks")


def test_totals_table_stays_small_over_many_batches(spark, tmp_path):
    # made-up messages for the test: nine files, one micro-batch each, and a restart after the fifth
    table, ckpt, src = str(tmp_path / "table"), str(tmp_path / "ckpt"), str(tmp_path / "in")
    messages = spark.range(90).selectExpr("'sales-csv' as topic", "concat(id, ',c', id % 7 + id div 30, ',1,', id) as value", "id div 10 as part")

    def arrive(parts):
        for part in parts:
            messages.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema("topic string, value string").option("maxFilesPerTrigger", 1).parquet(src)
        sales_stream.start_running_totals(stream, table, ckpt, snapshot_every=2).awaitTermination()

    arrive(range(5))
    arrive(range(5, 9))
    want = sales_stream.running_totals(sales_stream.sale_amounts(messages))
    same_multiset(want.selectExpr("customerId", "total", "total / n as avg"), sales_stream.read_totals(spark, table))
    assert len([f for f in os.listdir(table) if f.startswith("piece=")]) <= 6
