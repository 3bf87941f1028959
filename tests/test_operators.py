"""Operators: last write wins, surrogate keys, write modes, gates and checks."""

import pytest
from pyspark.sql import functions as F

from larder.operators.dedup import first_per_key, latest_per_key
from larder.operators.keys import assign_surrogate_keys
from larder.operators.merge import ConflictingAppend, insert_if_absent, new_log_rows, upsert_by_key, upsert_columns
from larder.operators.quality import count_violations
from larder.operators.resolve import gate_until_first_miss


def test_latest_and_first_per_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", 2, "w"), ("b", None, "v")],
                               "k string, o int, v string")
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], ["o", "v"]).collect()}
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["o", "v"]).collect()}
    assert latest == {"a": "z", "b": "w"}
    assert first == {"a": "x", "b": "v"}


def test_surrogate_keys_are_exact_ranks_whatever_the_partitioning(spark):
    base = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), F.lit("x").alias("p"))
    one = assign_surrogate_keys(base.repartition(1), ["k"], start_after=10)
    many = assign_surrogate_keys(base.repartition(13), ["k"], start_after=10)
    a = {r.k: r.id for r in one.collect()}
    b = {r.k: r.id for r in many.collect()}
    assert a == b
    assert sorted(a.values()) == list(range(11, 5011))
    assert all(a[k] < a[k + 1] for k in range(4999))


def test_surrogate_keys_start_after_a_scalar(spark):
    target = spark.createDataFrame([(5,), (42,)], "id long")
    new = spark.createDataFrame([("b",), ("a",)], "k string")
    out = assign_surrogate_keys(new, ["k"], start_after=target.select(F.max("id")).scalar())
    assert {r.k: r.id for r in out.collect()} == {"a": 43, "b": 44}


def test_write_modes(spark):
    target = spark.createDataFrame([(1, "a", "keep"), (2, "b", "keep")], "id int, v string, extra string")
    batch = spark.createDataFrame([(2, None, "new"), (3, "c", "new")], "id int, v string, extra string")
    up = {r.id: (r.v, r.extra) for r in upsert_by_key(target, batch, ["id"]).collect()}
    assert up == {1: ("a", "keep"), 2: (None, "new"), 3: ("c", "new")}
    ins = {r.id: r.v for r in insert_if_absent(target, batch, ["id"]).collect()}
    assert ins == {1: "a", 2: "b", 3: "c"}
    cols = {r.id: (r.v, r.extra) for r in upsert_columns(target, batch.select("id", "v"), ["id"], ["v"]).collect()}
    assert cols == {1: ("a", "keep"), 2: (None, "keep"), 3: ("c", None)}
    assert upsert_by_key(upsert_by_key(target, batch, ["id"]), batch, ["id"]).count() == 3


def test_appending_to_a_log_is_idempotent_and_rejects_conflicts(spark):
    log = spark.createDataFrame([(1, "a")], "id long, v string")
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id long, v string")
    once = log.unionByName(new_log_rows(log, batch, "id"))
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "b")]
    assert new_log_rows(once, batch, "id").isEmpty()
    with pytest.raises(ConflictingAppend):
        new_log_rows(once, spark.createDataFrame([(2, "changed")], "id long, v string"), "id")


def test_gate_until_first_miss(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, True)], "id int, ok boolean")
    accepted, held = gate_until_first_miss(df, ["id"], "ok")
    assert [r.id for r in accepted.collect()] == [1]
    assert sorted(r.id for r in held.collect()) == [2, 3]
    all_ok = spark.createDataFrame([(1, True), (2, True)], "id int, ok boolean")
    accepted, held = gate_until_first_miss(all_ok, ["id"], "ok")
    assert accepted.count() == 2 and held.count() == 0


def test_count_violations_treats_null_as_passing(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "x int")
    out = {r.rule: r.violations for r in count_violations(df, {"neg": F.col("x") < 0, "nul": F.col("x").isNull(),
                                                               "none": F.col("x") > 100}).collect()}
    assert out == {"neg": 1, "nul": 1, "none": 0}
