"""Operators and column functions on small hand-built tables with odd rows:
nulls, blank text, repeated rows and repeated keys."""

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from orderflow.functions import dates, pricing, text, udfs
from orderflow.operators import aggregates, mutations, quality, relational
from orderflow.operators.windows import global_row_numbers
from orderflow.session import materialize

LINE_SCHEMA = "order_id string, line string, status string, quantity double, ts timestamp"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def lines(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    t1 = dt.datetime(2025, 2, 1)
    return spark.createDataFrame(
        [
            ("A", "10", "open", 5.0, t0),
            ("A", "10", "open", 5.0, t0),  # exact repeat
            ("A", "10", "closed", 7.0, t1),  # later version
            ("A", "20", None, None, None),
            ("B", "10", "open", 1.0, None),
            ("B", "10", "open", 2.0, t0),
            (None, "10", "open", 3.0, t0),  # null key part
        ],
        LINE_SCHEMA,
    )


def test_latest_by_key_prefers_latest_and_treats_null_time_as_oldest(lines):
    got = {(r.order_id, r.line): (r.status, r.quantity) for r in mutations.latest_by_key(lines, ["order_id", "line"], "ts").collect()}
    assert got[("A", "10")] == ("closed", 7.0)
    assert got[("B", "10")] == ("open", 2.0)
    assert got[("A", "20")] == (None, None)
    assert got[(None, "10")] == ("open", 3.0)
    assert len(got) == 4


def test_upsert_replaces_keys_keeps_repeats_and_is_idempotent(spark, lines):
    changes = spark.createDataFrame([("A", "10", "shipped", 9.0, None), ("C", "10", "new", 1.0, None)], LINE_SCHEMA)
    once = mutations.upsert(lines, changes, ["order_id", "line"])
    twice = mutations.upsert(once, changes, ["order_id", "line"])
    assert bag(once) == bag(twice)
    keyed = Counter((r.order_id, r.line) for r in once.collect())
    assert keyed[("A", "10")] == 1 and keyed[("C", "10")] == 1 and keyed[("B", "10")] == 2


def test_upsert_columns_writes_nulls_and_adds_new_keys(spark, lines):
    target = lines.where(F.col("order_id") == "B")
    changes = spark.createDataFrame([("B", "10", None), ("Z", "99", "x")], "order_id string, line string, status string")
    out = mutations.upsert_columns(target, changes, ["order_id", "line"]).collect()
    b = [r for r in out if r.order_id == "B"]
    assert len(b) == 2 and all(r.status is None for r in b) and sorted(r.quantity for r in b) == [1.0, 2.0]
    z = [r for r in out if r.order_id == "Z"][0]
    assert z.status == "x" and z.quantity is None and z.ts is None


def test_delete_by_key_keeps_null_keys(spark, lines):
    doomed = spark.createDataFrame([("A",), (None,)], "order_id string")
    out = mutations.delete_by_key(lines, doomed, ["order_id"])
    assert sorted((r.order_id or "-") for r in out.collect()) == ["-", "B", "B"]


def test_split_duplicates_reports_each_dropped_row_once(lines):
    kept, dropped = mutations.split_duplicates(lines, ["order_id", "line"], "ts")
    assert kept.count() == 4
    got = sorted((r.order_id, r.status, r.quantity) for r in dropped.collect())
    assert got == [("A", "open", 5.0), ("B", "open", 1.0)]


def test_split_duplicates_shuffles_whole_rows_once(spark, lines, monkeypatch):
    plans = []

    def keep(marked):
        plans.append(marked._jdf.queryExecution().executedPlan().toString())
        return materialize(marked)

    monkeypatch.setattr(mutations, "materialize", keep)
    t0 = dt.datetime(2025, 1, 1)
    more = [("C", "10", None, None, None), ("C", "10", None, None, None), ("C", "10", None, 1.0, None), ("D", None, "open", 1.0, t0), ("D", None, "open", None, t0), ("D", None, "open", None, t0), ("D", None, "shut", 0.0, None)]
    kept, dropped = mutations.split_duplicates(lines.unionByName(spark.createDataFrame(more, LINE_SCHEMA)), ["order_id", "line"], "ts")
    # one shuffle of rows by key and time; the others find the latest time of each key
    assert len(re.findall(r"Exchange hashpartitioning\(_at#", plans[0])) == 2 and plans[0].count("Exchange") == 3
    assert all("Exchange" not in result._jdf.queryExecution().executedPlan().toString() for result in (kept, dropped))
    values = lambda df: Counter((r.order_id, r.status, r.quantity) for r in df.collect())
    assert values(kept) == Counter([("A", "closed", 7.0), ("A", None, None), ("B", "open", 2.0), (None, "open", 3.0), ("C", None, 1.0), ("D", "open", 1.0)])
    assert values(dropped) == Counter([("A", "open", 5.0), ("B", "open", 1.0), ("C", None, None), ("D", "open", None), ("D", "shut", 0.0)])


def test_blank_detection(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("\t",), ("NULL",), (" null ",), ("nullx",), ("ACTIVE",)], "v string")
    got = [r.b for r in df.select(text.is_blank("v").alias("b")).collect()]
    assert got == [True, True, True, True, True, True, False, False]
    filled = quality.default_when_blank(df, "v", "ACTIVE").collect()
    assert [r.v for r in filled][-2:] == ["nullx", "ACTIVE"]


def test_split_valid_keeps_valid_repeats_and_distinct_invalid(spark):
    df = spark.createDataFrame([(1, "APPLICATION"), (1, "APPLICATION"), (2, None), (2, None), (3, " APPLICATION")], "k int, bu string")
    ok, bad = quality.split_valid(df, "bu", "APPLICATION")
    assert ok.count() == 2 and bad.count() == 2
    empty_ok, empty_bad = quality.split_valid(df.limit(0), "bu", "APPLICATION")
    assert empty_ok.count() == 0 and empty_bad.count() == 0


def test_text_tokens(spark):
    df = spark.createDataFrame([("WO1_a_b",), ("WO2",), ("",), (None,)], "w string")
    got = [(r.t, r.s) for r in df.select(text.text_before("w", "_").alias("t"), text.split_get("w", "_", 1).alias("s")).collect()]
    assert got == [("WO1", "a"), ("WO2", None), ("", None), (None, None)]


def test_us_dates_and_zones(spark):
    import datetime as dt

    df = spark.createDataFrame([("1/2/2024",), ("01/02/2024",), ("02/30/2024",), ("2024-01-02",), ("N/A",), (None,)], "d string")
    got = [r.x for r in df.select(dates.parse_us_date("d").alias("x")).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 2), None, None, None, None]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 0, 0, 123456),)], "t timestamp")
    r = ts.select(dates.format_in_zone("t", "Asia/Kolkata").alias("k"), dates.utc_day("t").alias("d")).first()
    assert r.k == "2024-01-02 04:30:00" and r.d == dt.date(2024, 1, 1)


def test_pricing_boundaries(spark):
    df = spark.createDataFrame([(1999.0,), (2000.0,), (1000.0,), (2500.0,), (2500.01,), (None,)], "a double")
    got = [(r.d, r.t) for r in df.select(pricing.tiered_discount("a").alias("d"), pricing.spend_tier("a").alias("t")).collect()]
    assert got[0][0] == pytest.approx(199.9) and got[1][0] == pytest.approx(400.0)
    assert [t for _, t in got] == ["Prime", "Prime", "Prime", "Prime", "ExtraPrime", "NonPrime"]
    assert got[5][0] is None


def test_vectorized_udf_matches_builtin_and_is_callable_from_sql(spark):
    df = spark.createDataFrame([(1999.0, 10.0), (2000.0, 0.0), (None, 1.0)], "a double, tax double")
    disc = udfs.register(spark, "discount", udfs.discount_series, "double")
    plus = udfs.vectorized(udfs.amount_with_tax_series, "double")
    got = df.select(disc("a").alias("u"), pricing.tiered_discount("a").alias("b"), plus("a", "tax").alias("p")).collect()
    for r in got:
        assert (r.u is None and r.b is None) or r.u == pytest.approx(r.b)
    assert [r.p for r in got][:2] == [2009.0, 2000.0]
    df.createOrReplaceTempView("amounts")
    assert spark.sql("select discount(a) as d from amounts where a = 2000").first().d == pytest.approx(400.0)


def test_user_aggregate_counts_null_groups(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", None), (None, None), (None, 2.0), (None, None)], "k string, q double")
    got = {r.k: r.rows for r in udfs.count_all_rows(df.repartition(3), ["k"]).collect()}
    assert got == {"x": 2, None: 3}


def test_nth_highest_rows_per_group_with_null_group_and_ties(spark):
    df = spark.createDataFrame(
        [(1, 10.0), (1, 10.0), (1, 7.0), (1, 7.0), (1, 3.0), (2, 5.0), (None, 4.0), (None, 2.0), (None, None)], "c int, a double"
    )
    got = Counter(tuple(r) for r in aggregates.nth_highest_rows(df, ["c"], "a", 2).collect())
    assert got == Counter({(1, 7.0): 2, (None, 2.0): 1})


def test_global_row_numbers_cover_one_to_n(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    out = global_row_numbers(df, [F.col("k"), F.col("id")], partitions=7).collect()
    ordered = sorted(out, key=lambda r: r.row_no)
    assert [r.row_no for r in ordered] == list(range(1, 5001))
    assert [(r.k, r.id) for r in ordered] == sorted((r.k, r.id) for r in out)


def test_match_count_and_columns_helpers(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    right = spark.createDataFrame([("a",), ("b",), ("b",)], "k string")
    assert [r.k for r in relational.where_match_count(left, right, [("k", "k")], 1).collect()] == ["a"]
    assert relational.columns_matching(left, "v").columns == ["v"]
    assert relational.columns_matching(left, "v", keep=False).columns == ["k"]
    schema = StructType([StructField("k", StringType(), False)])
    nulls = spark.createDataFrame([(None,), ("x",)], "k string")
    assert relational.not_null_violations(nulls, schema).count() == 1


def test_sql_and_dataframe_forms_agree(spark):
    import os

    from orderflow.plans import reports

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert bag(reports.high_value_customers(spark, d)) == bag(reports.high_value_customers_sql(spark, d))


def test_spread_ranks_match_windows_with_a_hot_group(spark):
    from pyspark.sql import Window

    from orderflow.operators.windows import spread_ranks, window_ranks

    rows = []
    import random

    rng = random.Random(3)
    for i in range(4000):
        g = "hot" if i % 3 else rng.choice(["a", "b", None])  # two thirds of rows in one group
        v = None if rng.random() < 0.05 else float(rng.randint(0, 300))
        rows.append((g, v, i))
    df = spark.createDataFrame(rows, "g string, v double, id int")
    w = Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))
    want = df.select("g", "v", "id", F.rank().over(w).alias("rnk"), F.dense_rank().over(w).alias("dense_rnk"), F.percent_rank().over(w).alias("percent_rnk"))
    b = {r.id: (r.rnk, r.dense_rnk, round(r.percent_rnk, 12)) for r in want.collect()}
    for got in (
        spread_ranks(df, ["g"], "v", descending=True, partitions=9),  # every group is spread
        window_ranks(df, ["g"], "v", descending=True),
    ):
        rows_out = got.collect()
        assert {r.id: (r.rnk, r.dense_rnk, round(r.percent_rnk, 12)) for r in rows_out} == b
        rn = {}
        for r in rows_out:
            rn.setdefault(r.g, []).append((r.rnk, r.rn))
        for pairs in rn.values():
            assert sorted(x for _, x in pairs) == list(range(1, len(pairs) + 1))
            assert all(rk <= x for rk, x in pairs)
