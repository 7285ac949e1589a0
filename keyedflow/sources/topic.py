"""The message topic as a source and a sink.

With ``fmt="kafka"`` these are Spark's Kafka source and sink (the connector jar must be on the
classpath; options such as ``kafka.bootstrap.servers`` pass straight through).  The subscription
tolerates lost offsets (``failOnDataLoss=false``) and, like a fresh Kafka query, starts from the
latest offsets unless ``startingOffsets`` says otherwise.

Offline, a topic is a folder of Parquet files with the same envelope columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``).  The file source keeps
track of which files it has read in the query checkpoint, as the Kafka source does with offsets.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.messages import ENVELOPE_SCHEMA
from keyedflow.workspace import named_in


def read_topic(
    spark: SparkSession,
    source: str,
    topic: str | None = None,
    *,
    stream: bool = True,
    fmt: str = "parquet",
    glob: str | None = None,
    **options: str,
) -> DataFrame:
    """Records of ``topic`` (all topics when None) with the full envelope.

    ``source`` is the Kafka bootstrap servers for ``fmt="kafka"``, else the topic folder;
    ``glob`` restricts what is read of the folder to the files, or folders of files, of that name."""
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        r = reader.format("kafka").option("kafka.bootstrap.servers", source).option("failOnDataLoss", "false")
        r = r.option("subscribe", topic) if topic else r.option("subscribePattern", ".*")
        for k, v in options.items():
            r = r.option(k, v)
        return r.load()
    r = reader.schema(ENVELOPE_SCHEMA)
    for k, v in options.items():
        r = r.option(k, v)
    df = r.parquet(named_in(source, glob) if glob else source)
    return df.where(F.col("topic") == F.lit(topic)) if topic else df


def read_topic_since(
    spark: SparkSession,
    source: str,
    topic: str,
    since: datetime,
    positions: str,
    *,
    fmt: str = "parquet",
    glob: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream ``topic`` from a point in time on, as for rebuilding a table after an outage.

    In each partition the stream begins at the smallest offset of any record created at or after
    ``since``, and takes all records from there on, older ones included.  A partition without such a
    record gives only what arrives after the start.  Offline these offsets are found once and kept in the folder
    ``positions``, so a restarted stream begins where the first one did; Kafka keeps them in the checkpoint."""
    if fmt == "kafka":
        start = {"startingTimestamp": str(int(since.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
        return read_topic(spark, source, topic, fmt=fmt, **(start | options))
    everything = read_topic(spark, source, topic, stream=False, glob=glob)
    first = F.min(F.when(F.col("timestamp") >= F.lit(since), F.col("offset")))
    starts = everything.groupBy("partition").agg(F.coalesce(first, F.max("offset") + 1).alias("first_offset"))
    starts.coalesce(1).write.mode("ignore").parquet(positions)
    starts = spark.read.schema("partition int, first_offset long").parquet(positions).withColumnRenamed("partition", "of")
    records = read_topic(spark, source, topic, glob=glob, **options)
    placed = records.join(F.broadcast(starts), records["partition"] == starts["of"], "left")  # one row per partition
    return placed.where("first_offset IS NULL OR offset >= first_offset").select(*records.columns)


def envelope(
    df: DataFrame, topic: str | Column, timestamp: Column | None = None, *, first_offset: int = 0, partitions: int = 8
) -> DataFrame:
    """Give ``key``/``value`` text records a topic envelope for the offline sink.

    The key's hash chooses the topic partition.  Offsets rise in write order from
    ``first_offset`` (with gaps, as compacted topics have); no shuffle is needed."""
    t = F.lit(topic) if isinstance(topic, str) else topic
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        t.alias("topic"),
        F.pmod(F.hash("key"), F.lit(partitions)).alias("partition"),
        (F.monotonically_increasing_id() + F.lit(first_offset)).alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_topic(df: DataFrame, target: str, *, fmt: str = "parquet", topic: str | None = None, **options: str) -> int:
    """Publish ``key``/``value`` records and return how many were delivered.

    Kafka: the sink fails the job when a record cannot be sent.  Offline: the records are
    written as envelope files under ``target``, after all offsets present, and counted back from
    these files; the job fails unless every record arrived.  One publisher writes at a time."""
    if fmt == "kafka":
        w = df.select("key", "value", *(["topic"] if "topic" in df.columns else [])).write.format("kafka")
        w = w.option("kafka.bootstrap.servers", target)
        if topic:
            w = w.option("topic", topic)
        for k, v in options.items():
            w = w.option(k, v)
        w.save()
        return -1
    spark = df.sparkSession
    spark.createDataFrame([], ENVELOPE_SCHEMA).coalesce(1).write.mode("ignore").parquet(target)
    before = spark.read.schema(ENVELOPE_SCHEMA).parquet(target)
    earlier = set(before.inputFiles())
    if "partition" not in df.columns:
        greatest = before.agg(F.max("offset")).first()[0]
        df = envelope(df, topic if topic else F.col("topic"), first_offset=0 if greatest is None else greatest + 1)
    sent = Observation()
    df.observe(sent, F.count(F.lit(1)).alias("records")).write.mode("append").parquet(target)
    expected = sent.get.get("records", 0)
    _check_delivery(spark, target, earlier, expected)
    return expected


def _check_delivery(spark: SparkSession, target: str, earlier: set[str], expected: int) -> None:
    """Fail unless the files that ``target`` holds beyond the ``earlier`` ones have all records."""
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    files = [f for f in reader.parquet(target).inputFiles() if f not in earlier]
    delivered = reader.parquet(*files).count() if files else 0
    if delivered < expected:
        raise RuntimeError(f"only {delivered} of {expected} records reached {target}")


def read_csv_stream(spark: SparkSession, path: str, schema, *, header: bool = True, **options: str) -> DataFrame:
    """New CSV files of a folder as a stream, typed by ``schema`` by position, with each
    file's header line skipped.  Bad cells become null (permissive mode).  Spark's CSV reader
    does not report line positions; :func:`keyedflow.streaming.ingest.read_landed_files` keeps
    them when the order of lines within a file matters."""
    r = spark.readStream.schema(schema).option("header", header).option("mode", "PERMISSIVE")
    for k, v in options.items():
        r = r.option(k, v)
    return r.csv(path)
