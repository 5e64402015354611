"""Operators on small rows built here, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import quality as q
from quarry.operators.changes import stamp_updates
from quarry.operators.keyed import first_per_key, insert_if_absent, latest_per_key, upsert_latest
from quarry.operators.keys import dense_ids
from quarry.operators.running import suffix_count
from quarry.plans import ssb


def _brute_suffix(rows):
    """Per key: flagged rows with ts >= this row's ts."""
    out = []
    for key, ts, flag in rows:
        out.append(sum(1 for k2, t2, f2 in rows if k2 == key and t2 >= ts and f2))
    return out


@pytest.mark.parametrize("bucket", [1, 7, 1000])
def test_suffix_count_matches_brute_force(spark, bucket):
    rnd = random.Random(bucket)
    # One hot key holding most rows, a null key, tied timestamps, and a key with no flags.
    rows = [("hot", rnd.randint(0, 60), rnd.random() < 0.2) for _ in range(300)]
    rows += [(None, 5, True), (None, 5, False), (None, 9, True)]
    rows += [("cold", 3, False), ("cold", 3, False), ("tie", 10, True), ("tie", 10, False)]
    df = spark.createDataFrame(rows, "k string, ts bigint, f boolean")
    got = (suffix_count(df, ["k"], "ts", F.col("f"), "n", bucket=bucket)
           .select("k", "ts", "f", "n").collect())
    want = _brute_suffix(rows)
    expected = sorted(zip([r[0] or "" for r in rows], [r[1] for r in rows], [r[2] for r in rows], want))
    assert sorted(((r.k or ""), r.ts, r.f, r.n) for r in got) == expected


def test_dense_ids_ordered_gap_free_and_repeatable(spark):
    # Code-point order: upper case before lower case, accents after ASCII.
    ids = ["b", "a", "B", "é", "ab", "a ", "Z", "zz", "e"] * 3
    df = spark.createDataFrame([(i,) for i in ids], "id string").distinct().repartition(5)
    first = {r.id: r.key for r in dense_ids(df, "key", order=["id"]).collect()}
    second = {r.id: r.key for r in dense_ids(df, "key", order=["id"]).collect()}
    assert first == second
    ordered = sorted(set(ids), key=lambda s: [ord(c) for c in s])
    assert [first[i] for i in ordered] == list(range(1, len(ordered) + 1))


def test_dense_ids_without_order_are_unique_and_dense(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("v", F.col("id") % 3)
    keys = [r.key for r in dense_ids(df, "key", start=10).collect()]
    assert sorted(keys) == list(range(10, 1010))


def test_latest_and_first_per_key(spark):
    rows = [(1, 5, "a"), (1, 7, "b"), (1, 7, None), (2, 1, "x"), (2, None, "y"), (3, 0, None)]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    latest = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], ["t", "v"]).collect()}
    first = {r.k: (r.t, r.v) for r in first_per_key(df, ["k"], ["t", "v"]).collect()}
    # Nulls order lowest: (7, 'b') beats (7, None); (None, 'y') loses to (1, 'x') for the latest.
    assert latest == {1: (7, "b"), 2: (1, "x"), 3: (0, None)}
    assert first == {1: (5, "a"), 2: (None, "y"), 3: (0, None)}


def test_rows_that_their_order_holds_whole_are_aggregated_once(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 1, "x"), ("a", 1, "x"), ("b", None, None), ("b", None, "y"), (None, 2, "z")], "k string, t int, v string")
    for pick, both, want in [(latest_per_key, "max_by(", {"a": (1, "x"), "b": (None, "y"), None: (2, "z")}),
                             (first_per_key, "min_by(", {"a": (1, None), "b": (None, None), None: (2, "z")})]:
        whole, partly = pick(df, ["k"], ["t", "v"]), pick(df, ["k"], ["t"])
        assert {r.k: (r.t, r.v) for r in whole.collect()} == want
        assert both not in whole._jdf.queryExecution().optimizedPlan().toString()
        assert both in partly._jdf.queryExecution().optimizedPlan().toString()


def test_upserts_in_batches_equal_one_load(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 20), rnd.randint(0, 50), f"v{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    whole = sorted(upsert_latest(None, df, ["k"], ["t", "v"]).collect())
    table = None
    for part in range(4):
        batch = df.where(F.col("t") % 4 == part)
        table = upsert_latest(table, batch, ["k"], ["t", "v"])
    assert sorted(table.collect()) == whole
    # Applying everything again changes nothing.
    assert sorted(upsert_latest(table, df, ["k"], ["t", "v"]).collect()) == whole


def test_insert_if_absent_keeps_first_and_is_idempotent(spark):
    old = spark.createDataFrame([(1, 0, "stored")], "k int, t int, v string")
    batch = spark.createDataFrame([(1, -5, "earlier"), (2, 3, "b2"), (2, 1, "b1")], "k int, t int, v string")
    fresh = insert_if_absent(old, batch, ["k"], ["t"])
    assert sorted(fresh.collect()) == [(2, 1, "b1")]
    table = old.unionByName(fresh)
    assert insert_if_absent(table, batch, ["k"], ["t"]).count() == 0


def test_stamp_updates_only_real_changes(spark):
    stamp = dt.datetime(2030, 1, 1)
    old_t = dt.datetime(2020, 1, 1)
    target = spark.createDataFrame(
        [(1, "A@x.org", old_t), (2, None, old_t), (3, "c@x.org", old_t), (4, "d@x.org", old_t)],
        "id int, email string, last_update timestamp")
    changes = spark.createDataFrame([(1, "a@x.org"), (2, None), (3, "c@x.org")], "id int, email string")
    got = {r.id: (r.email, r.last_update) for r in
           stamp_updates(target, changes, ["id"], ["email"], "last_update", F.lit(stamp)).collect()}
    assert got == {1: ("a@x.org", stamp), 2: (None, old_t), 3: ("c@x.org", old_t), 4: ("d@x.org", old_t)}


def test_quality_checks_and_gate(spark):
    # Made-up rows for the test: one orphan, one repeated key, one null, one out-of-range value.
    child = spark.createDataFrame([(1, 10), (2, 99), (2, None), (3, 10)], "id int, parent int")
    parent = spark.createDataFrame([(10,), (11,)], "pid int")
    checks = q.union_checks([
        q.has_rows("child", child),
        q.not_null("child", child, ["id", "parent"]),
        q.unique_key("child", child, ["id"]),
        q.references("child", child, "parent", "parent", parent, "pid"),
        q.domain("child", child, [("parent", (10, 50))]),
    ])
    got = {(r.check, r.column_name): (r.observed, r.passed) for r in checks.collect()}
    assert got == {
        ("has_rows", None): (4, True),
        ("not_null", "id"): (0, True),
        ("not_null", "parent"): (1, False),
        ("unique", "id"): (1, False),
        ("references parent.pid", "parent"): (1, False),
        ("domain", "parent"): (1, False),
    }
    with pytest.raises(q.CheckFailed):
        q.enforce(checks)
    q.enforce(checks.where(F.col("passed")))


def test_sensitive_patterns(spark):
    # Made-up values for the test: an e-mail, a 40-digit hex digest, and near misses.
    df = spark.createDataFrame([
        ("mail me at a.b@example.org now",), ("no at-sign here",), ("0123456789abcdef0123456789abcdef01234567",),
        ("x0123456789abcdef0123456789abcdef012345678",), (None,)], "t string")
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
                ("hex_secret", r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{40}(?![0-9A-Fa-f])")]
    got = {r.check: r.observed for r in q.sensitive("t", df, [("t", F.col("t"))], patterns).collect()}
    assert got == {"sensitive email": 1, "sensitive hex_secret": 1}


def test_enforce_reports_all_failed_rows(spark):
    checks = spark.range(60).selectExpr("id as name", "false as passed")
    with pytest.raises(q.CheckFailed, match="^60 check"):
        q.enforce(checks)


def test_order_year_reaches_the_scan(spark, sf0001):
    orders = ssb.orders_of_year(spark, sf0001, 1997)
    assert "GreaterThanOrEqual(o_orderdate" in orders._jdf.queryExecution().executedPlan().toString()
    every = spark.read.parquet(f"{sf0001}/orders.parquet")
    assert orders.count() == every.where("year(o_orderdate) = 1997").count() > 0
