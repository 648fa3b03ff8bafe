"""Jobs whose result SQL cannot state exactly, against plain-Python versions."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from orderflow.plans import line_features, reports, table_versions
from orderflow.session import load

FOLDERS = ["sf0.01", "odd"]


def data(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_encode_order_json(spark, folder):
    want = Counter()
    for r in load(spark, data(folder), "demand_orders").collect():
        doc = {}
        for k, v in (("id", r.id), ("type", r.type)):
            if v is not None:
                doc[k] = v
        customer = {k: v for k, v in (("customer_id", r.customer_id), ("customer_site", r.customer_site)) if v is not None}
        doc["customer"] = customer
        if r.u_salesorderuserstatus is not None:
            doc["status"] = r.u_salesorderuserstatus
        want[(r.id, json.dumps(doc, separators=(",", ":"), ensure_ascii=False))] += 1
    got = Counter()
    for r in reports.encode_order_json(spark, data(folder)).collect():
        got[(r.id, json.dumps(json.loads(r.json), separators=(",", ":"), ensure_ascii=False))] += 1
        assert list(json.loads(r.json)) == [k for k in ("id", "type", "customer", "status") if k in json.loads(r.json)]
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_quantity_map(spark, folder):
    sums = defaultdict(dict)
    orders = set()
    for r in load(spark, data(folder), "demand_lines").select("order_id", "line", "quantity").collect():
        orders.add(r.order_id)
        if r.line is None:
            continue
        cur = sums[r.order_id].get(r.line)
        if r.quantity is not None:
            cur = (cur or 0.0) + r.quantity
        sums[r.order_id][r.line] = cur
    got = {r.order_id: (r.qty_by_line, r.qty_line_10) for r in line_features.line_quantity_map(spark, data(folder)).collect()}
    assert set(got) == orders
    for o in orders:
        m, v10 = got[o]
        want = sums.get(o, {})
        assert set(m) == set(want)
        for k in want:
            assert (m[k] is None and want[k] is None) or m[k] == pytest.approx(want[k])
        assert (v10 is None and want.get("10") is None) or v10 == pytest.approx(want.get("10"))


def _latest(rows):
    """Per key, the greatest modified_date (null oldest) and the set of rows holding it."""
    best = {}
    for r in rows:
        k = (r.order_id, r.line)
        t = r.modified_date or dt.datetime.min
        if k not in best or t > best[k][0]:
            best[k] = (t, {tuple(r)})
        elif t == best[k][0]:
            best[k][1].add(tuple(r))
    return best


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_line_versions_and_dedupe_review(spark, folder):
    rows = load(spark, data(folder), "demand_lines").collect()
    best = _latest(rows)
    kept = table_versions.latest_line_versions(spark, data(folder)).collect()
    assert len(kept) == len(best)
    for r in kept:
        assert tuple(r) in best[(r.order_id, r.line)][1]
    review = table_versions.split_duplicate_lines(spark, data(folder)).collect()
    kept_rows = {tuple(r)[:-1] for r in review if r.kept}
    dropped = Counter(tuple(r)[:-1] for r in review if not r.kept)
    assert kept_rows == {tuple(r) for r in kept}
    assert set(dropped) == {tuple(r) for r in rows} - kept_rows
    assert all(c == 1 for c in dropped.values())
