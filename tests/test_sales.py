"""Sales message jobs against their SQL statements."""

import os

import pytest

from orderflow.plans import sales
from tests.compare import assert_same_rows

PAIRS = [
    (sales.sale_discounts_and_tiers, sales.SALE_DISCOUNTS_AND_TIERS_SQL),
    (sales.sale_amounts_by_function, sales.SALE_AMOUNTS_BY_FUNCTION_SQL),
    (sales.sales_message_totals, sales.SALES_MESSAGE_TOTALS_SQL),
    (sales.second_highest_sale_per_customer, sales.SECOND_HIGHEST_SALE_PER_CUSTOMER_SQL),
    (sales.topic_lookback_sales, sales.TOPIC_LOOKBACK_SALES_SQL),
    (sales.redelivered_sales_messages, sales.REDELIVERED_SALES_MESSAGES_SQL),
    (sales.daily_sales_totals, sales.DAILY_SALES_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_topic_records_honour_quotes(spark):
    # payloads made up for the test: quoted, padded, unreadable, short and null
    values = ['"7","8",9,"10.5"', " 1 , 2 , x , 4 ", "5", None]
    rows = [(i, "k", "sales-csv", v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "offset long, msg_key string, topic string, value string").selectExpr("*", "timestamp'2026-01-01' as ts")
    found = {r[0]: tuple(r[2:]) for r in sales.topic_lookback_sales_of(messages).collect()}
    assert found == {0: (7, 8, 9, 10.5), 1: (1, 2, None, 4.0), 2: (5, None, None, None), 3: (None,) * 4}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_messages_match_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(sales.late_sales_messages(spark, data_dir), data_dir, sales.LATE_SALES_MESSAGES_SQL)


def test_running_max_before_spreads_a_large_group(spark):
    import random

    from orderflow.operators.windows import running_max_before

    rng = random.Random(11)
    rows = [("p0" if i % 4 else rng.choice(["p1", None]), i, rng.choice([None, float(rng.randint(0, 1000))])) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, o int, v double")
    got = {r.o: r.m for r in running_max_before(df, ["g"], "o", "v", "m", partitions=7).collect()}
    best = {}
    for g, o, v in sorted(rows, key=lambda r: r[1]):
        want = best.get(g)
        assert got[o] == want, (g, o)
        if v is not None:
            best[g] = v if want is None else max(want, v)


def test_text_after_a_json_object_is_corrupt(spark):
    lines = spark.createDataFrame([('{"transactionId":"a"}',), ('{"transactionId":"a"} x',), ('{"transactionId":"a"},{}',)], "value string")
    assert [r["corrupt"] is None for r in sales.decode_json_sales(lines).collect()] == [True, False, False]


def test_wall_clock_in_a_repeated_hour(spark):
    from orderflow.functions.dates import format_in_zone

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = spark.sql("select timestamp_seconds(x) as t from values (1730611800), (1730615400) as v(x)")
        assert [r[0] for r in instants.select(format_in_zone("t", "Asia/Kolkata")).collect()] == ["2024-11-03 11:00:00", "2024-11-03 12:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
