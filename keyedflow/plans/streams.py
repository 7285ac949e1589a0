"""Streaming jobs over the tables of a data folder.

Each job starts a Structured Streaming query on a table file of the folder, runs it until it
has processed everything available (``availableNow``), and returns what its sink holds.  State,
checkpoints and outputs live in a new folder under ``spark.checkpoint.dir``.  In production
the same functions in :mod:`keyedflow.streaming` run with a processing-time trigger against a
live source.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from keyedflow.functions.messages import ENVELOPE_SCHEMA, PERSON_TOPIC
from keyedflow.sources.tables import KeyedTable, read_table
from keyedflow.sources.topic import read_topic
from keyedflow.streaming import ingest as S
from keyedflow.streaming import lag
from keyedflow.streaming.windows import count_windows, counts_table
from keyedflow.workspace import new_work_dir

TOPIC_FILE = "topic_messages.parquet"


def run_person_ingest(spark: SparkSession, data_dir: str) -> str:
    """Stream the person topic of ``data_dir`` into a new keyed person table, with rejects and
    a change feed; returns the run folder (``table``, ``rejects``, ``changes``)."""
    root = new_work_dir(spark, "person_topic_ingest")
    q = S.ingest_person_topic(
        spark, data_dir, S.person_table(f"{root}/table"), f"{root}/checkpoint", f"{root}/rejects",
        glob=TOPIC_FILE, feed_path=f"{root}/changes",
    )
    S.run(q)
    return root


def person_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed person table after streaming the whole topic: per first name the record last
    by (timestamp, partition, offset)."""
    root = run_person_ingest(spark, data_dir)
    return read_table(spark, S.person_table(f"{root}/table")).select("firstname", "lastname", "birthdate")


def person_table_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change rows each micro-batch of the person ingest produced: ``batch_id, change
    (insert or update), firstname, lastname, birthdate, timestamp, partition, offset``."""
    root = run_person_ingest(spark, data_dir)
    return S.read_batches(spark, f"{root}/changes", S.CHANGES_SCHEMA).select(
        "batch_id", "change", "firstname", "lastname", "birthdate", "timestamp", "partition", "offset"
    )


#: From when the topic is replayed unless told otherwise.
REPLAY_SINCE = datetime(2026, 2, 15, tzinfo=UTC)


def person_topic_replay(spark: SparkSession, data_dir: str, since: datetime = REPLAY_SINCE, fmt: str = "orc") -> DataFrame:
    """The person table rebuilt in a new store of format ``fmt`` by replaying the topic from ``since`` on."""
    root = new_work_dir(spark, "person_topic_replay")
    table = S.person_table(f"{root}/store", fmt)
    S.run(S.ingest_person_topic(spark, data_dir, table, f"{root}/checkpoint", f"{root}/rejects", glob=TOPIC_FILE, since=since))
    return read_table(spark, table).select("firstname", "lastname", "birthdate")


def topic_envelope_read(spark: SparkSession, data_dir: str, topic: str = PERSON_TOPIC) -> DataFrame:
    """Every record of ``topic`` as the subscription delivers it, envelope unchanged."""
    root = new_work_dir(spark, "topic_envelope_read")
    records = read_topic(spark, data_dir, topic, glob=TOPIC_FILE)
    S.run(S.start(records, f"{root}/checkpoint", S.write_batches(f"{root}/records"), output_mode="append"))
    return S.read_batches(spark, f"{root}/records", ENVELOPE_SCHEMA).select(*ENVELOPE_SCHEMA.fieldNames())


def topic_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record of every topic landed once, partitioned by topic and UTC day."""
    root = new_work_dir(spark, "topic_raw_landing")
    records = read_topic(spark, data_dir, None, glob=TOPIC_FILE)
    S.run(S.start(records, f"{root}/checkpoint", S.land_raw_records(f"{root}/raw"), output_mode="append"))
    return S.read_landed_records(spark, f"{root}/raw").select(
        "topic", "day", "partition", "offset", "key", "value", "timestamp", "timestampType"
    )


def contact_search_fields_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search-field table kept current while contact document versions stream in."""
    root = new_work_dir(spark, "contact_search_fields_stream")
    docs = S.stream_table_file(spark, data_dir, "contact_docs")
    table = S.contact_fields_table(f"{root}/table")
    S.run(S.contact_fields_stream(docs, table, f"{root}/checkpoint"))
    return read_table(spark, table).drop("updated_at")


def messages_per_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per topic and one-minute window of record time, counted as a stream."""
    root = new_work_dir(spark, "messages_per_minute_stream")
    records = read_topic(spark, data_dir, None, glob=TOPIC_FILE)
    table = counts_table(f"{root}/table")
    S.run(count_windows(records, table, f"{root}/records", f"{root}/checkpoint"))
    return read_table(spark, table)


def _first_seen(spark: SparkSession, data_dir: str, job: str, max_lag_ns: int) -> KeyedTable:
    """Stream both probe logs into a new table of first sightings."""
    root = new_work_dir(spark, job)
    writes, sightings = (S.stream_table_file(spark, data_dir, name) for name in ("probe_writes", "probe_sightings"))
    table = lag.first_seen_table(f"{root}/table")
    S.run(lag.track_first_seen(writes, sightings, table, f"{root}/events", f"{root}/checkpoint", max_lag_ns=max_lag_ns))
    return table


def replication_lag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per write its first sighting within a minute and the lag, kept current as both logs stream in."""
    return lag.lags(spark, _first_seen(spark, data_dir, "replication_lag_stream", 60 * lag.NANOS_PER_SECOND))


def lag_sla_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes that no site saw within a second, kept current as both logs stream in."""
    return lag.overdue(spark, _first_seen(spark, data_dir, "lag_sla_alerts_stream", lag.NANOS_PER_SECOND))
