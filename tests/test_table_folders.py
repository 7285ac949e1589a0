"""Streams over tables that are folders of part files."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from keyedflow.functions.messages import ENVELOPE_SCHEMA, PERSON_TOPIC
from keyedflow.plans import streams

MOMENT = datetime(2026, 2, 1, tzinfo=UTC)


@pytest.fixture()
def folder(spark, scratch):
    """A data folder whose topic has six records in three files, made up for these tests."""
    rows = [
        (None, bytearray(b'{"firstname":"n%d","lastname":"l","birthdate":"b"}' % i), PERSON_TOPIC, 0, i, MOMENT, 0) for i in range(6)
    ]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(3).write.parquet(f"{scratch}/topic_messages.parquet")
    return scratch


@pytest.fixture()
def silent(scratch):
    """A data folder whose topic has no records yet."""
    (Path(scratch) / "topic_messages.parquet").mkdir()
    return scratch


def test_change_feed(spark, folder):
    changes = streams.person_table_change_feed(spark, folder).select("change", "firstname", "offset").collect()
    assert sorted(map(tuple, changes)) == [("insert", f"n{i}", i) for i in range(6)]


def test_envelopes(spark, folder):
    records = streams.topic_envelope_read(spark, folder).select("topic", "offset", "value", "timestampType").collect()
    assert sorted((r.topic, r.offset, r.timestampType) for r in records) == [(PERSON_TOPIC, i, 0) for i in range(6)]
    assert all(b'"n%d"' % r.offset in r.value for r in records)


@pytest.mark.parametrize("job", [streams.topic_envelope_read, streams.person_table_change_feed])
def test_no_records_yet(spark, silent, job):
    assert job(spark, silent).collect() == []


def test_raw_landing(spark, folder):
    landed = streams.topic_raw_landing(spark, folder).select("topic", "day", "offset").collect()
    assert sorted(map(tuple, landed)) == [(PERSON_TOPIC, MOMENT.date(), i) for i in range(6)]


def test_nothing_to_land_yet(spark, silent):
    landed = streams.topic_raw_landing(spark, silent)
    assert landed.collect() == [] and "day" in landed.columns
