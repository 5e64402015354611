"""Property tests: operators agree with plain Python on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.keyed import first_per_key, insert_if_absent, upsert_latest
from quarry.operators.keys import dense_ids
from quarry.operators.running import suffix_sum

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

keys = st.sampled_from(["a", "b", "hot", None])
rows_strategy = st.lists(st.tuples(keys, st.integers(-50, 50), st.integers(0, 3)), min_size=1, max_size=60)


@SETTINGS
@given(rows=rows_strategy, bucket=st.sampled_from([1, 3, 17, 1000]))
def test_suffix_sum_is_a_newest_first_running_sum(spark, rows, bucket):
    indexed = [(k, ts, v, i) for i, (k, ts, v) in enumerate(rows)]
    df = spark.createDataFrame(indexed, "k string, ts bigint, v int, i int")
    got = {r.i: r.s for r in suffix_sum(df, ["k"], "ts", F.col("v"), "s", bucket=bucket).collect()}
    for k, ts, _, i in indexed:
        assert got[i] == sum(v for k2, t2, v, _ in indexed if k2 == k and t2 >= ts)


@SETTINGS
@given(ids=st.lists(st.text(alphabet="aAbB é0_", min_size=0, max_size=4), min_size=1, max_size=40))
def test_dense_ids_follow_code_point_order(spark, ids):
    df = spark.createDataFrame([(i,) for i in set(ids)], "id string")
    got = {r.id: r.n for r in dense_ids(df, "n", order=["id"]).collect()}
    ordered = sorted(set(ids), key=lambda s: s.encode("utf-8"))
    assert [got[i] for i in ordered] == list(range(1, len(ordered) + 1))


events = st.lists(st.tuples(st.integers(1, 6), st.integers(0, 20), st.sampled_from(["x", "y", None])),
                  min_size=1, max_size=40)


@SETTINGS
@given(rows=events, split=st.integers(0, 40))
def test_keyed_loads_do_not_depend_on_batches(spark, rows, split):
    df = spark.createDataFrame(rows, "k int, t int, v string")
    head = spark.createDataFrame(rows[:split], "k int, t int, v string")
    tail = spark.createDataFrame(rows[split:], "k int, t int, v string")
    whole_latest = sorted(map(tuple, upsert_latest(None, df, ["k"], ["t", "v"]).collect()), key=str)
    batched = upsert_latest(upsert_latest(None, tail, ["k"], ["t", "v"]), head, ["k"], ["t", "v"])
    assert sorted(map(tuple, batched.collect()), key=str) == whole_latest

    table = insert_if_absent(None, head, ["k"], ["t", "v"])
    table = table.unionByName(insert_if_absent(table, tail, ["k"], ["t", "v"]))
    whole_first = sorted(map(tuple, first_per_key(df, ["k"], ["t", "v"]).collect()), key=str)
    # Insert-if-absent keeps the first row of the earliest batch holding a key.
    expected = {}
    for part in (rows[:split], rows[split:]):
        best = {}
        for k, t, v in part:
            cur = best.get(k)
            cand = (t, (v is not None, v or ""))
            if cur is None or cand < (cur[0], (cur[1] is not None, cur[1] or "")):
                best[k] = (t, v)
        for k, tv in best.items():
            expected.setdefault(k, tv)
    assert sorted(map(tuple, table.collect()), key=str) == sorted(
        [(k, t, v) for k, (t, v) in expected.items()], key=str)
    if split == 0 or split >= len(rows):
        assert sorted(map(tuple, table.collect()), key=str) == whole_first
