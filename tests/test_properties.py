"""Property tests: keyed upserts are idempotent and keep exactly one row per changed key."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderflow.operators import mutations

keys = st.sampled_from(["a", "b", "c", None])
rows = st.lists(st.tuples(keys, st.sampled_from(["10", "20"]), st.one_of(st.none(), st.integers(-5, 5)), st.integers(0, 3)), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, changes=rows)
def test_upsert_is_idempotent_and_keyed(spark, target, changes):
    schema = "order_id string, line string, q int, v int"
    t = spark.createDataFrame(target, schema)
    c = spark.createDataFrame(changes, schema)
    once = mutations.upsert(t, c, ["order_id", "line"], order_col="v")
    twice = mutations.upsert(once, c, ["order_id", "line"], order_col="v")
    a = Counter(tuple(r) for r in once.collect())
    assert a == Counter(tuple(r) for r in twice.collect())
    changed = {(r[0], r[1]) for r in changes}
    per_key = Counter((r[0], r[1]) for r in a.elements())
    for k in changed:
        assert per_key[k] == 1
    untouched = Counter(r for r in target if (r[0], r[1]) not in changed)
    kept = Counter(r for r in a.elements() if (r[0], r[1]) not in changed)
    assert kept == untouched
