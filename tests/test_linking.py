"""Order-linking stages: SQL statements, a worked allocation case, and the
rank allocation against a plain loop over random orders."""

import os
import random

import pytest
from pyspark.sql import functions as F

from orderflow.plans import linking
from orderflow.session import shared_dir
from tests.compare import assert_same_rows

ALLOC_SCHEMA = "orderid string, pliid string, itemid string, lineid string, available_quantity double, available_closed_quantity double, plirank int"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (linking.current_order_lines, linking.CURRENT_ORDER_LINES_SQL),
        (linking.historical_order_lines, linking.HISTORICAL_ORDER_LINES_SQL),
        (linking.item_alias_final, linking.ITEM_ALIAS_FINAL_SQL),
    ],
    ids=["current_order_lines", "historical_order_lines", "item_alias_final"],
)
def test_stage_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def allocate_loop(rows):
    """Plain model of rank allocation: iterate ranks, award, subtract from every row."""
    by_order = {}
    for r in rows:
        by_order.setdefault(r[0], []).append(list(r))
    awards = []
    for order, rs in by_order.items():
        ranks = sorted({r[6] for r in rs if r[6] is not None})
        for rank in ranks:
            won = []
            for pli in sorted({r[1] for r in rs if r[6] == rank}):
                mine = [r for r in rs if r[1] == pli]
                qs = [r[4] for r in mine if r[4] is not None]
                cs = [r[5] for r in mine if r[5] is not None]
                if not qs:
                    continue
                m = min(qs)
                c = min(cs) if cs else None
                line = min(r[3] for r in mine if r[4] == m)
                if m > 0:
                    awards.append((order, pli, line, m, c))
                    won.append((m, c))
            used = max((m for m, _ in won), default=0)
            used_c = max((c for _, c in won if c is not None), default=0)
            for r in rs:
                if r[4] is not None:
                    r[4] -= used
                if r[5] is not None:
                    r[5] -= used_c
    return sorted(awards)


def run_allocation(spark, rows):
    alloc = spark.createDataFrame(rows, ALLOC_SCHEMA)
    overlap = alloc.select("orderid", "pliid").distinct()
    got = linking.allocate_by_rank_of(alloc, overlap).collect()
    return sorted(tuple(r) for r in got)


def test_worked_allocation_case(spark):
    rows = [
        ("o", "A", "x", "1", 10.0, 6.0, 1),
        ("o", "A", "y", "2", 4.0, 1.0, 1),
        ("o", "B", "x", "1", 10.0, 6.0, 2),
        ("o", "C", "y", "2", 4.0, 1.0, 3),
    ]
    assert run_allocation(spark, rows) == [("o", "A", "2", 4.0, 1.0), ("o", "B", "1", 6.0, 5.0)]


def test_allocation_matches_loop_on_random_orders(spark):
    rng = random.Random(7)
    rows = []
    for o in range(300):
        plis = rng.randint(1, 4)
        ranks = {f"P{p}": rng.randint(1, 3) for p in range(plis)}
        for p in ranks:
            for item in rng.sample(["a", "b", "c"], rng.randint(1, 3)):
                q = None if rng.random() < 0.1 else float(rng.randint(-3, 12))
                c = None if rng.random() < 0.15 else float(rng.randint(-2, 8))
                rows.append((f"O{o}", p, item, str(rng.randint(1, 4) * 10), q, c, ranks[p]))
    assert run_allocation(spark, rows) == allocate_loop(rows)


def test_linking_keys_are_unique(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    run = linking.LinkingRun.load(spark, data_dir, keep=linking.LinkingRun.written(spark))
    sli = run.sliorders
    assert sli.count() == sli.select("order_id", "line").distinct().count()
    final = run.orderspli
    assert final.count() == final.select("orderid", "pliid").distinct().count()
    assert final.where(F.col("pliqty").isNull() | F.col("closed_pliqty").isNull()).count() == 0
    # every historical line key ends up in sliorders with historical values
    hist_keys = run.historical.select("order_id", "line").distinct()
    assert hist_keys.join(sli.where(F.col("status") == "historical"), ["order_id", "line"], "left_anti").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linking_stages_against_sql_over_written_tables(spark, folder):
    """Each stage after ``sliorders`` against SQL over the tables the earlier stages wrote."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    run = linking.LinkingRun.load(spark, data_dir, keep=linking.LinkingRun.written(spark))

    def frame(df):
        return df.toPandas()

    views = {"sliorders": frame(run.sliorders.select("order_id", "line", "part_name", "quantity", "closed_quantity"))}
    assert_same_rows(run.stage, data_dir, linking.STAGE_FROM_SLIORDERS_SQL, extra=views)
    views["stage"] = frame(run.stage)
    assert_same_rows(run.order_plis, data_dir, linking.ORDER_PLIS_FROM_STAGE_SQL, extra=views)
    views["order_plis"] = frame(run.order_plis)
    assert_same_rows(run.seed, data_dir, linking.SEED_FROM_STAGE_SQL, extra=views)
    views["seed"] = frame(run.seed)
    assert_same_rows(run.allocation, data_dir, linking.ALLOCATION_FROM_STAGE_SQL, extra=views)
    views["allocation"] = frame(run.allocation)
    assert_same_rows(run.overlap, data_dir, linking.OVERLAP_FROM_ALLOCATION_SQL, extra=views)
    views["overlap"] = frame(run.overlap)
    assert_same_rows(run.pli_quantities, data_dir, linking.PLI_QUANTITIES_FROM_ALLOCATION_SQL, extra=views)
    views["pli_quantities"] = frame(run.pli_quantities)

    competing = run.allocation.join(run.overlap, ["orderid", "pliid"], "left_semi")
    rows = [tuple(r) for r in competing.select("orderid", "pliid", "itemid", "lineid", "available_quantity", "available_closed_quantity", "plirank").collect()]
    awards = sorted(tuple(r) for r in run.awards.collect())
    assert awards == allocate_loop(rows)

    views["awards"] = frame(run.awards)
    assert_same_rows(run.purged_unallocated, data_dir, linking.LINKS_FROM_AWARDS_SQL, extra=views)
    views["purged"] = frame(run.purged_unallocated)
    final = run.orderspli
    assert final.count() == final.select("orderid", "pliid").distinct().count()
    got = {(r.orderid, r.pliid): (r.lineid, r.pliqty, r.closed_pliqty) for r in final.collect()}
    from tests.compare import duckdb_rows

    want = {(r[0], r[1]): (r[2], r[3], r[4]) for r in duckdb_rows(data_dir, linking.FINAL_LINKS_SQL, views)}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0] and got[k][1] == want[k][1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_consolidated_lines_against_python(spark, folder):
    """``sliorders`` rebuilt in Python for keys whose standing rows are unique."""
    import datetime as dt

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    run = linking.LinkingRun.load(spark, data_dir)
    cols = linking.SLIORDER_COLUMNS
    current, hist = {}, {}
    for r in run.current_with_modified.collect():
        d = r.asDict()
        k = (d["order_id"], d["line"])
        t = d.pop("modified_date") or dt.datetime.min
        if k not in current or t > current[k][0]:
            current[k] = (t, [d])
        elif t == current[k][0]:
            current[k][1].append(d)
    for r in run.historical.collect():
        hist.setdefault((r.order_id, r.line), []).append(r.asDict())
    got = {(r.order_id, r.line): r.asDict() for r in linking.consolidate_order_lines_of(run.current_with_modified, run.historical).collect()}
    assert set(got) == set(current) | set(hist)
    checked = 0
    for k, row in got.items():
        cur = current.get(k, (None, []))[1]
        hs = hist.get(k, [])
        if len({tuple(sorted(c.items())) for c in cur}) > 1 or len({tuple(sorted(h.items())) for h in hs}) > 1:
            continue  # the standing row is not unique; its values are open
        want = {c: None for c in cols}
        if cur:
            want.update(cur[0])
        if hs:
            want.update(hs[0])
        assert {c: row[c] for c in cols} == {c: want[c] for c in cols}
        checked += 1
    assert checked > 0


def test_linking_audit_appends_and_stops_at_a_failure(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    tables = {t: spark.read.parquet(f"{data_dir}/{t}.parquet") for t in linking.LINKING_TABLES}
    audit_path = str(tmp_path / "audit")
    run, audit = linking.run_order_linking(spark, tables, audit_path)
    rows = {r.tablename: r for r in audit.collect()}
    assert set(rows) == {"sliorders", "itemalias_final", "plilinking_stage", "orderspli_allocation", "orderspli"}
    assert all(r.status for r in rows.values())
    assert rows["orderspli"]["count"] == run.orderspli.count()
    assert rows["orderspli_allocation"]["count"] == run.seed.count()
    # a stage that cannot run: the rules table lacks the item column
    broken = dict(tables, linking_rules=tables["linking_rules"].drop("itemid"))
    _, audit2 = linking.run_order_linking(spark, broken, audit_path)
    after = audit2.collect()
    assert len(after) == 5 + 3
    failed = [r for r in after if not r.status]
    assert [r.tablename for r in failed] == ["plilinking_stage"] and failed[0]["count"] is None


def test_runs_share_one_audit_table(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = f"{shared_dir(spark)}/order_link_audit"
    assert linking.order_link_audit(spark, data_dir).count() == 5
    before = spark.read.parquet(table).count()
    assert linking.order_link_audit(spark, data_dir).count() == 5
    assert spark.read.parquet(table).count() == before + 5


def test_consolidation_is_repeatable(spark):
    """Two runs on the same rows in another order give the same sliorders, ties included."""
    from collections import Counter

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    first = linking.LinkingRun.load(spark, data_dir).sliorders
    reordered = {t: spark.read.parquet(f"{data_dir}/{t}.parquet").repartition(7).sortWithinPartitions(F.rand(5)) for t in linking.LINKING_TABLES}
    second = linking.LinkingRun(reordered).sliorders
    assert Counter(tuple(r) for r in first.collect()) == Counter(tuple(r) for r in second.collect())


STAGE_SCHEMA = "order_id string, line_id string, sli string, pli string, itemid string, qty_per double, quantity double, closed_quantity double"


def test_available_quantities_edge_rules(spark):
    stage = spark.createDataFrame(
        [
            ("o", "10", "s1", "P", "a", 3.0, 10.0, 4.0),  # uniform qty_per: floor((10 + 5) / 3) = 5
            ("o", "20", "s1", "P", "a", 3.0, 5.0, None),
            ("o", "10", "s2", "P", "b", 2.0, 3.0, 1.0),  # disagreeing qty_per: floor(3/2 + 4/4) = 2
            ("o", "30", "s2", "P", "b", 4.0, 4.0, 1.0),
            ("o", "10", "s3", "P", "c", 0.0, 9.0, 9.0),  # zero qty_per gives null
            ("o", "10", "s4", "P", "d", 2.0, None, None),  # only null quantities give null
        ],
        STAGE_SCHEMA,
    )
    seed = spark.createDataFrame([("o", "P", i) for i in "abcd"], "orderid string, pliid string, itemid string")
    got = {r.itemid: (r.available_quantity, r.available_closed_quantity) for r in linking.available_quantities_of(seed, stage).collect()}
    assert got == {"a": (5.0, 1.0), "b": (2.0, 0.0), "c": (None, None), "d": (None, None)}
    lines = {r.itemid: r.lineid for r in linking.assign_allocation_line_of(seed, stage).collect()}
    assert lines == {"a": "20", "b": "30", "c": "10", "d": "10"}


def test_pli_links_only_when_every_rule_item_is_staged(spark):
    rules = spark.createDataFrame(
        [(1, "K1", "a", 1.0, 1, "ACTIVE"), (2, "K1", "b", 1.0, 1, None), (3, "K2", "a", 1.0, 2, "INACTIVE")],
        "rule_id bigint, pli string, itemid string, qty_per double, priority int, is_active string",
    )
    stage = spark.createDataFrame(
        [
            ("o1", "20", "s", "K1", "a", 1.0, 1.0, 0.0),
            ("o1", "100", "t", "K1", "b", 1.0, 1.0, 0.0),  # text order: '100' < '20'
            ("o1", "20", "s", "K2", "a", 1.0, 1.0, 0.0),
            ("o2", "10", "s", "K1", "a", 1.0, 1.0, 0.0),  # o2 lacks item b of K1
            ("o2", "10", "s", "K2", "a", 1.0, 1.0, 0.0),
        ],
        STAGE_SCHEMA,
    )
    got = sorted((r.orderid, r.pliid, r.lineid) for r in linking.order_plis_of(stage, rules).collect())
    assert got == [("o1", "K1", "100"), ("o1", "K2", "20"), ("o2", "K2", "10")]
    seed = linking.seed_allocation_of(stage, linking.order_plis_of(stage, rules))
    ranks = {(r.orderid, r.pliid): r.plirank for r in linking.rank_order_plis_of(seed, rules).collect()}
    assert ranks == {("o1", "K1"): 1, ("o1", "K2"): 2, ("o2", "K2"): 1}


def test_bill_of_materials_links(spark):
    lines = spark.createDataFrame([("O1", "10", "A"), ("O1", "20", "a"), ("O2", "10", None), ("O3", "10", "B")], "order_id string, line string, part_name string")
    bom = spark.createDataFrame([("P1", "A"), ("P1", "A"), ("P2", "A"), ("P3", "B"), ("P4", None)], "pli string, sli string")
    links = linking.link_by_bom_of(lines, bom)
    assert sorted(map(tuple, links.collect())) == [("O1", "10", "P1"), ("O1", "10", "P2"), ("O3", "10", "P3")]
    old = spark.createDataFrame([("O1", "P1", "10", 5.0, 1.0)], "orderid string, pliid string, lineid string, pliqty double, closed_pliqty double")
    added = {(r.orderid, r.pliid): r.pliqty for r in linking.add_links(old, links).collect()}
    assert added == {("O1", "P1"): 5.0, ("O1", "P2"): None, ("O3", "P3"): None}


def test_staged_rows_are_never_dealt_out_between_tasks(spark):
    """The staging table has a row for each line, alias and rule; only the fewer lines may be shuffled for it."""
    lines = spark.createDataFrame([("O1", "10", "A", 1.0, 0.0)] * 2 + [("O1", "20", "B", 2.0, None)], "order_id string, line string, part_name string, quantity double, closed_quantity double")
    aliases = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", "x"), ("B", "y")], "sales_item_id string, itemaliasid string")
    rules = spark.createDataFrame([("P", "x", 1.0), ("P", "x", 1.0), ("Q", "x", 2.0), ("Q", "y", 1.0)], "pli string, itemid string, qty_per double")
    stage = linking.link_candidates_of(lines, aliases, rules)
    assert sorted(tuple(r)[:6] for r in stage.collect()) == [
        ("O1", "10", "A", "P", "x", 1.0), ("O1", "10", "A", "Q", "x", 2.0), ("O1", "20", "B", "P", "x", 1.0), ("O1", "20", "B", "Q", "x", 2.0), ("O1", "20", "B", "Q", "y", 1.0),
    ]
    top = stage._jdf.queryExecution().optimizedPlan()
    while top.nodeName() == "Project":
        top = top.children().head()
    assert top.nodeName() == "Join"
    links = linking.order_plis_of(stage, rules)
    assert sorted(tuple(r)[:3] for r in links.collect()) == [("O1", "P", "10"), ("O1", "Q", "10")]
    assert sorted(map(str, linking.linked_stage_of(stage, links, rules).collect())) == sorted(map(str, stage.collect()))


def test_joins_of_lines_and_links_keep_all_partitions(spark):
    """Merged partitions would let the memory of a single task grow with the table."""
    lines = spark.createDataFrame([("O1", "10", "A", "x", 1.0, 0.0), ("O2", "10", "A", "x", 2.0, None)], "order_id string, line_id string, sli string, itemid string, quantity double, closed_quantity double")
    rules = spark.createDataFrame([("P", "x", 1.0, 1)], "pli string, itemid string, qty_per double, priority int")
    stage = linking.staged_rules_of(lines, rules)
    links = linking.order_plis_of(stage, rules)
    limit, parts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        seed = linking.seed_allocation_of(stage, links)
        for df in (seed, linking.available_quantities_of(seed, stage), linking.assign_allocation_line_of(seed, stage), linking.rank_order_plis_of(seed, rules)):
            assert df.rdd.getNumPartitions() == parts and df.count() == 2
        run = linking.LinkingRun.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
        assert run.sliorders.rdd.getNumPartitions() == parts
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_allocation_follows_from_the_items_of_orders(spark, tmp_path):
    """Allocation rows outnumber lines by far: each is made where its order is, and equals what its staged rows give."""
    lines = spark.createDataFrame(
        [("O1", "10", "s", "x", 10.0, 4.0), ("O1", "9", "s", "x", 5.0, None), ("O1", "20", "t", "y", 7.0, 1.0), ("O2", "10", "s", "x", None, None), ("O3", "10", "u", "z", 3.0, 3.0)],
        "order_id string, line_id string, sli string, itemid string, quantity double, closed_quantity double",
    )
    rules = spark.createDataFrame(
        [("P", "x", 3.0, 2), ("P", "y", 2.0, 2), ("Q", "x", 2.0, 1), ("Q", "x", 4.0, 1), ("R", "y", 0.0, 2), ("S", "y", 1.0, 3), ("S", "z", 1.0, 3), ("T", "z", None, 1)],
        "pli string, itemid string, qty_per double, priority int",
    )
    linking.order_items_of(lines).write.parquet(str(tmp_path / "orders"))
    orders = spark.read.parquet(str(tmp_path / "orders"))
    sets = linking.linked_sets_of(orders, rules)
    table = linking.allocation_table(orders, sets, rules)
    stage = linking.staged_rules_of(lines, rules)
    seed = linking.seed_allocation_of(stage, linking.order_plis_of(stage, rules))
    key = linking.ALLOCATION_KEY
    want = linking.available_quantities_of(seed, stage).join(linking.assign_allocation_line_of(seed, stage), key).join(linking.rank_order_plis_of(seed, rules), key).select(*table.columns)
    assert sorted(map(str, table.collect())) == sorted(map(str, want.collect()))
    assert {(r.orderid, r.pliid) for r in table.collect()} == {("O1", "P"), ("O1", "Q"), ("O1", "R"), ("O2", "Q"), ("O3", "T")}
    # the larger line of s stands in the rows of P and of Q (two rules), that of t in P and R; in O2 the two rules of Q compete
    assert {tuple(r) for r in linking.overlapping_plis_of(lines, orders, sets).collect()} == {("O1", "P"), ("O1", "Q"), ("O1", "R"), ("O2", "Q")}
    top = table._jdf.queryExecution().optimizedPlan()
    while top.nodeName() == "Project":
        top = top.children().head()
    assert top.nodeName() == "Join"


def test_links_and_allocation_rows_are_made_in_the_row_of_their_order_and_pli(spark, tmp_path):
    """They outnumber the lines by far, so no step after the awards may join or group them to settle quantities."""
    lines = spark.createDataFrame(
        [("O1", "1", "s", "x", 10.0, 6.0), ("O1", "2", "t", "y", 4.0, 1.0), ("O2", "10", "u", "z", 3.0, None)],
        "order_id string, line_id string, sli string, itemid string, quantity double, closed_quantity double",
    )
    rules = spark.createDataFrame([("A", "x", 1.0, 1), ("A", "y", 1.0, 1), ("B", "x", 1.0, 2), ("C", "z", 1.0, 3)], "pli string, itemid string, qty_per double, priority int")
    orders = linking.order_items_of(lines)
    sets = linking.linked_sets_of(orders, rules)
    settled = linking.settled_plis_of(orders, linking.contested_items_of(lines, orders, sets), linking.ranked_sets_of(sets, rules))
    settled.write.parquet(str(tmp_path / "settled"))
    plis = spark.read.parquet(str(tmp_path / "settled"))

    links = linking.purge_unallocated_of(linking.upserted_links_of(plis, linking.free_link(), F.col("award")))
    assert sorted(map(tuple, links.collect())) == [("O1", "A", "2", 4.0, 1.0), ("O1", "B", "1", 6.0, 5.0), ("O2", "C", "10", 3.0, 0.0)]
    first = linking.upserted_links_of(plis, linking.free_link()).drop("allocated")
    assert sorted(map(tuple, first.collect())) == [("O1", "A", "1", None, None), ("O1", "B", "1", None, None), ("O2", "C", "10", 3.0, None)]
    left = linking.allocation_after_awards(plis)
    assert sorted(map(tuple, left.collect())) == [
        ("O1", "A", "x", "1", 0.0, 0.0, 1), ("O1", "A", "y", "2", -6.0, -5.0, 1), ("O1", "B", "x", "1", 0.0, 0.0, 2), ("O2", "C", "z", "10", 3.0, None, 1),
    ]
    for table in (links, first, left):
        shown = table._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in shown and "Aggregate" not in shown


def test_linking_moves_only_the_columns_that_it_reads(spark):
    """Lines with tied keys are the same ones with all columns and with few; columns that can't matter are left out early."""
    rng = random.Random(5)
    numbers = {"quantity", "shippedqty", "closed_quantity"}

    def table(columns):
        rows = [[rng.choice("123") if c in linking.LINE_KEY else rng.choice([1.0, 2.0, None]) if c in numbers else rng.choice(["a", "b", None]) for c in columns] for _ in range(60)]
        return spark.createDataFrame(rows, ", ".join(f"{c} {'double' if c in numbers else 'string'}" for c in columns))

    current, historical = table([*linking.SLIORDER_COLUMNS, "modified_date"]), table(linking.HISTORICAL_COLUMNS).where("order_id < '3'")
    few = linking.consolidate_order_lines_of(current, historical, linking.LINKED_COLUMNS)
    whole = linking.consolidate_order_lines_of(current, historical).select(*linking.LINKED_COLUMNS)
    assert few.count() == 9 and sorted(map(str, few.collect())) == sorted(map(str, whole.collect()))
    plan = few._jdf.queryExecution().optimizedPlan().toString()
    assert "max(struct" in plan and not any("u_warehouse_source" in line for line in plan.splitlines() if "max(struct" in line)
