"""Readers and writers on small hand-made files and an embedded database.

All inputs here are made up for the tests: short sales lines with headers,
trailers, padded and malformed fields, blank lines and repeats.
"""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from orderflow.sources import files

SALES = StructType(
    [
        StructField("transactionId", LongType()),
        StructField("customerId", IntegerType()),
        StructField("itemId", IntegerType()),
        StructField("amountPaid", DoubleType()),
    ]
)
LINES = [
    "transactionId,customerId,itemId,amountPaid",
    "1,7,3,10.5",
    " 2 , 7 ,4, 20 ",
    "2, 7,4,20",
    "3,x,5,1.0",
    "4,8,6",
    "5,8,6,1,extra",
    "",
    "6,,7,2.5",
    "Count,6",
]


def write_lines(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)


def test_read_delimited_skips_prefixes_and_types_fields(spark, tmp_path):
    path = str(tmp_path / "sales")
    write_lines(spark, path, LINES)
    got = Counter(tuple(r) for r in files.read_delimited(spark, path, SALES, ",", ("transactionId", "Count")).collect())
    assert got == Counter(
        {
            (1, 7, 3, 10.5): 1,
            (2, 7, 4, 20.0): 2,
            (3, None, 5, 1.0): 1,
            (4, 8, 6, None): 1,
            (5, 8, 6, 1.0): 1,
            (None, None, None, None): 1,
            (6, None, 7, 2.5): 1,
        }
    )


def test_dropmalformed_keeps_only_well_formed_lines(spark, tmp_path):
    path = str(tmp_path / "sales")
    write_lines(spark, path, LINES)
    rows, bad = files.read_csv_dropmalformed(spark, path, SALES)
    assert Counter(tuple(r) for r in rows.collect()) == Counter({(1, 7, 3, 10.5): 1, (2, 7, 4, 20.0): 2, (6, None, 7, 2.5): 1})
    assert bad.count() == len(LINES) - 4


def test_drop_header_and_schema_file(spark, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    write_lines(spark, a, ["name,site", "P1,S1", "P2,"])
    write_lines(spark, b, ["name,site", "P3,S3", "name,site"])
    got = sorted(tuple(r) for r in files.read_drop_header(spark, [a, b], ["name", "site"]).collect())
    assert got == [("P1", "S1"), ("P2", ""), ("P3", "S3")]
    data, schema = str(tmp_path / "codes"), str(tmp_path / "schema")
    write_lines(spark, data, ["site, A ,dc", "site,,  "])
    write_lines(spark, schema, ["code_list , value,type"])
    got = [tuple(r) for r in files.read_with_schema_file(spark, data, schema).orderBy("value").collect()]
    assert got == [("site", None, None), ("site", "A", "dc")]


def test_text_line_csv_round_trip(spark, tmp_path):
    values = ['a,b', ' padded ', 'quote " inside', '', 'multi\nline', "back\\slash"]
    path = str(tmp_path / "out")
    files.write_text_lines_csv(spark.createDataFrame([(v,) for v in values], "value string"), path)
    assert Counter(r.value for r in files.read_text_lines_csv(spark, path).collect()) == Counter(values)


def test_decode_csv_column(spark):
    df = spark.createDataFrame([("1, 2 ,3,4.5",), ('"7",8,9,1',)], "value string")
    got = [tuple(r) for r in files.decode_csv_column(df, "value", "a bigint, b int, c int, d double").collect()]
    assert got == [(1, 2, 3, 4.5), (7, 8, 9, 1.0)]


@pytest.fixture()
def derby(tmp_path):
    # an embedded database inside the test's JVM; no server, no port
    return f"jdbc:derby:{tmp_path}/db;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_one_csv_file_holds_rows_made_in_many_tasks(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    out = tmp_path / "one"
    files.write_csv(spark.range(0, 40, 1, 4).select("id", task("id").alias("task")), str(out), files=1)
    assert len(list(out.glob("part-*"))) == 1
    back = spark.read.csv(str(out), header=True, schema="id long, task int").collect()
    assert sorted(r.id for r in back) == list(range(40)) and {r.task for r in back} == {0, 1, 2, 3}
