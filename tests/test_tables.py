"""Keyed tables: create-if-absent, last-write-wins upserts, replays and null keys."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from keyedflow.operators.latest import latest_by_key
from keyedflow.sources.tables import KeyedTable, NullKeyError, compact, ensure_table, read_table, upsert

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("version", T.LongType()), T.StructField("v", T.StringType())])


def _rows(spark, table):
    return sorted(tuple(r) for r in read_table(spark, table).collect())


def test_keyed_table_sequence(spark, scratch):
    table = KeyedTable(f"{scratch}/t", SCHEMA, ("id",), ("version",))
    ensure_table(spark, table)
    assert _rows(spark, table) == []

    def write(rows, wid, **kw):
        upsert(spark.createDataFrame(rows, SCHEMA), table, wid, **kw)

    write([(1, 1, "a"), (2, 2, "b"), (1, 3, "c")], "b0", seq=0)
    assert _rows(spark, table) == [(1, 3, "c"), (2, 2, "b")]
    write([(2, 4, None)], "b1", seq=1)
    assert _rows(spark, table) == [(1, 3, "c"), (2, 4, None)]
    write([(1, 2, "z")], "b2", seq=2)
    assert _rows(spark, table) == [(1, 3, "c"), (2, 4, None)]
    write([(1, 2, "z")], "b2", seq=2)
    ensure_table(spark, table)
    assert _rows(spark, table) == [(1, 3, "c"), (2, 4, None)]
    with pytest.raises(NullKeyError):
        write([(None, 5, "q")], "b3", seq=3)
    write([(None, 5, "q"), (3, 1, "x")], "b4", seq=4, reject_path=f"{scratch}/rejects")
    assert _rows(spark, table) == [(1, 3, "c"), (2, 4, None), (3, 1, "x")]
    assert [tuple(r)[:3] for r in spark.read.parquet(f"{scratch}/rejects").collect()] == [(None, 5, "q")]
    small = compact(spark, table, f"{scratch}/compacted")
    assert _rows(spark, small) == _rows(spark, table)


def test_latest_by_key_independent_of_partitioning(spark):
    # A hot key with many versions spread over many partitions.
    rows = [(1 if i % 3 else i, i % 97, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, o long, v string")
    a = sorted(tuple(r) for r in latest_by_key(df, ["k"], ["o"]).collect())
    b = sorted(tuple(r) for r in latest_by_key(df.repartition(17), ["k"], ["o"]).collect())
    want = {}
    for k, o, v in rows:
        if k not in want or (o, v) > want[k][1:]:
            want[k] = (k, o, v)
    assert a == b == sorted(want.values())


def test_latest_by_key_combines_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, 1, "a")], "k long, o long, v string")
    plan = latest_by_key(df, ["k"], ["o"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_probe_log_load_rerun_leaves_table_unchanged(spark, scratch, data_root):
    from keyedflow.plans.probes import load_probe_log, probe_table, read_writes

    writes = read_writes(spark, f"{data_root}/sf0.01")
    table = probe_table(f"{scratch}/ns/probe")
    first = sorted(tuple(r) for r in load_probe_log(spark, writes, table, f"{scratch}/rejects").collect())
    files = sorted(os.listdir(table.path))
    second = sorted(tuple(r) for r in load_probe_log(spark, writes, table, f"{scratch}/rejects").collect())
    assert first == second and sorted(os.listdir(table.path)) == files
    assert len(first) == writes.select("run_id", "id").distinct().count()


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 5), st.sampled_from(["a", "b", None])), min_size=1, max_size=40),
    st.integers(1, 4),
    st.randoms(use_true_random=False),
)
def test_upserts_independent_of_batches_and_order(spark, rows, batches, rnd):
    import tempfile

    shuffled = rows[:]
    rnd.shuffle(shuffled)
    table = KeyedTable(f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/t", SCHEMA, ("id",), ("version",))
    ensure_table(spark, table)
    for i in range(batches):
        part = shuffled[i::batches]
        if part:
            upsert(spark.createDataFrame(part, SCHEMA), table, f"b{i}", seq=i)
    got = sorted(tuple(r) for r in read_table(spark, table).collect())
    want = {}
    for k, v, s in rows:
        # Greatest version wins; ties break on the value, nulls lowest.
        if k not in want or (v, s is not None, s or "") > (want[k][1], want[k][2] is not None, want[k][2] or ""):
            want[k] = (k, v, s)
    assert got == sorted(want.values())
