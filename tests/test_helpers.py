"""Smaller helpers on made-up inputs: nested XML, dataset copies, catalog DDL,
date distances and a text-line stream."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from orderflow.functions import dates
from orderflow.sources import catalog, files


def test_read_xml_repeated_children(spark, tmp_path):
    # a made-up order document with repeated line elements and attributes
    doc = (
        "<orders><order id='1'><line no='10'><part>P1</part></line><line no='20'><part>P2</part></line></order>"
        "<order id='2'><line no='10'><part>P3</part></line></order></orders>"
    )
    path = tmp_path / "orders.xml"
    path.write_text(doc)
    got = sorted((r._no, r.part) for r in files.read_xml_repeated(spark, str(path), "order", "line").collect())
    assert got == [(10, "P1"), (10, "P3"), (20, "P2")]


def test_copy_dataset_between_formats(spark, tmp_path):
    src, dst = str(tmp_path / "json"), str(tmp_path / "csv")
    spark.createDataFrame([(1, "a"), (2, None)], "k int, v string").write.json(src)
    files.copy_dataset(spark, "json", {"path": src}, "csv", {"path": dst, "header": "true"})
    back = spark.read.options(header=True).schema("k int, v string").csv(dst)
    assert sorted((r.k, r.v) for r in back.collect()) == [(1, "a"), (2, None)]


def test_catalog_ddl_insert_and_listing(spark):
    name = "ddl_probe_orders"
    catalog.drop_table(spark, name)
    catalog.create_table(spark, name, "id string, qty double, unit string", partition_by=["unit"])
    rows = spark.createDataFrame([("o1", 1.0, "APPLICATION"), ("o2", None, None)], "id string, qty double, unit string")
    catalog.insert_into(rows, name)
    assert name in catalog.list_tables(spark)
    assert Counter(tuple(r) for r in spark.table(name).collect()) == Counter(tuple(r) for r in rows.collect())
    catalog.drop_table(spark, name)
    assert not catalog.table_exists(spark, name)


def test_date_distance(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 31), dt.date(2024, 2, 29)), (dt.date(2024, 1, 1), dt.date(2024, 1, 15)), (None, dt.date(2024, 1, 1))], "a date, b date")
    days, months = dates.date_distance("a", "b")
    got = [(r.d, r.m) for r in df.select(days.alias("d"), months.alias("m")).collect()]
    assert got[0] == (31, 1.0) and got[1][0] == -14 and got[1][1] < 0 and got[2] == (None, None)


def test_text_line_stream(spark, tmp_path):
    src, out, ckpt = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "ckpt")
    src.mkdir()
    (src / "a.txt").write_text("1,7,3,10.5\n2,7,4,20\n")
    lines = files.stream_lines(spark, "text", path=str(src))
    q = lines.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["1,7,3,10.5", "2,7,4,20"]
    assert spark.read.parquet(out).where(F.col("value").isNull()).count() == 0
