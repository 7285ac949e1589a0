"""Topic source and sink, the CSV stream source, key lookups and write stamps."""

import os

import pytest
from pyspark.sql import functions as F
from keyedflow.functions.messages import PERSON_TOPIC, person_messages
from keyedflow.operators.lag import stamp_writes
from keyedflow.operators.lookup import lookup, lookup_many
from keyedflow.sources.topic import _check_delivery, read_topic, write_topic


def test_lookup_and_stamp(spark):
    table = spark.createDataFrame([(1, 1, 10), (1, 2, 20)], "run_id long, id long, write_ns long")
    assert [r.write_ns for r in lookup(table, {"run_id": 1, "id": 2}, ["write_ns"]).collect()] == [20]
    plan = lookup(table, {"run_id": 1, "id": 2})._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan
    asked = spark.createDataFrame([(1, 2), (1, 3), (1, 3)], "run_id long, id long")
    assert sorted(tuple(r) for r in lookup_many(table, asked, ["run_id", "id"], ["write_ns"]).collect()) == [(1, 2, 20), (1, 3, None)]
    ts = spark.createDataFrame([("2026-02-01 00:00:00.000001",)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    assert stamp_writes(ts, "t").first().write_ns == 1_769_904_000_000_001_000


def test_publish_counts_only_its_own_files(spark, scratch, data_root):
    persons = spark.read.parquet(f"{data_root}/sf0.001/persons.parquet")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        first = write_topic(person_messages(persons), f"{scratch}/topic")
        second = write_topic(person_messages(persons), f"{scratch}/topic")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert first == second == persons.count()
    back = read_topic(spark, f"{scratch}/topic", PERSON_TOPIC, stream=False)
    assert back.select("topic", "partition", "offset").distinct().count() == back.count() == 2 * first


def test_publish_notices_a_lost_file(spark, scratch):
    messages = spark.createDataFrame([(str(i), "{}") for i in range(8)], "key string, value string").repartition(4)
    write_topic(messages, f"{scratch}/topic", topic="t")
    earlier = set(spark.read.parquet(f"{scratch}/topic").inputFiles())
    write_topic(messages, f"{scratch}/topic", topic="t")
    _check_delivery(spark, f"{scratch}/topic", earlier, 8)
    lost = next(f for f in spark.read.parquet(f"{scratch}/topic").inputFiles() if f not in earlier and spark.read.parquet(f).count())
    with pytest.raises(RuntimeError, match="of 8 records"):
        _check_delivery(spark, f"{scratch}/topic", earlier | {lost}, 8)
