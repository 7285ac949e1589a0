"""Keyed tables in other formats and behind connectors, and replaying a topic from a point in time."""

import json
import os
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

from keyedflow.functions.messages import ENVELOPE_SCHEMA
from keyedflow.plans import streams
from keyedflow.sources.tables import read_table

T0 = datetime(2026, 2, 1, tzinfo=UTC)


class FolderStore(DataSource):
    """A stand-in for a store that replaces rows by key: one file per key, made up for these tests."""

    @classmethod
    def name(cls):
        return "folderstore"

    def schema(self):
        return "firstname string, lastname string, birthdate string, timestamp timestamp, partition int, offset long"

    def reader(self, schema):
        return FolderReader(self.options["folder"])

    def writer(self, schema, overwrite):
        return FolderWriter(self.options["folder"])


class FolderReader(DataSourceReader):
    def __init__(self, folder):
        self.folder = folder

    def read(self, partition):
        for name in sorted(os.listdir(self.folder)):
            with open(os.path.join(self.folder, name)) as file:
                row = json.load(file)
            yield (*row[:3], datetime.fromisoformat(row[3]), *row[4:])


class FolderWriter(DataSourceWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, rows):
        for row in rows:
            with open(os.path.join(self.folder, row[0].encode().hex()), "w") as file:
                json.dump([*row[:3], row[3].isoformat(), *row[4:]], file)
        return WriterCommitMessage()


FolderStore.__module__ = FolderReader.__module__ = FolderWriter.__module__ = "__main__"  # executors get them by value


def record(minute: int, partition: int, offset: int, first, last, topic="crm.person.v1"):
    value = json.dumps({"firstname": first, "lastname": last}) if first else "{}"
    return (b"k", value.encode(), topic, partition, offset, T0 + timedelta(minutes=minute), 0)


def publish(spark, folder, records):
    spark.createDataFrame(records, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def rows(spark, table):
    return sorted(tuple(r) for r in read_table(spark, table).select("firstname", "lastname").collect())


def test_replay_from_the_start_gives_the_whole_table(spark, data_root):
    d = f"{data_root}/sf0.001"
    replayed = streams.person_topic_replay(spark, d, since=datetime(2000, 1, 1, tzinfo=UTC))
    assert sorted(map(repr, replayed.collect())) == sorted(map(repr, streams.person_topic_ingest(spark, d).collect()))
