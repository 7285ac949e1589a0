"""Windowed counts of topic records that take in late and redelivered records.

Each micro-batch files its records in a :class:`~keyedflow.streaming.timelog.TimeLog`, counts the windows
it touched anew over distinct ``(topic, partition, offset)`` and upserts them.  Every record counts,
however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedflow.sources.tables import KeyedTable, ensure_table, upsert
from keyedflow.streaming.ingest import start, write_name
from keyedflow.streaming.timelog import TimeLog

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("records", T.LongType()),
    ]
)
RECORD_SCHEMA = (
    T.StructType()
    .add("topic", "string")
    .add("partition", "integer")
    .add("offset", "long")
    .add("window_start", "timestamp")
    .add("window_end", "timestamp")
)


def counts_table(path: str) -> KeyedTable:
    """Per topic and window the latest count: key (topic, window_start)."""
    return KeyedTable(path, COUNTS_SCHEMA, ("topic", "window_start"), ())


def count_windows(
    records: DataFrame, table: KeyedTable, log_path: str, checkpoint: str, *, window: str = "1 minute", trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``table`` current with the number of distinct records per topic and window of record time."""
    spark = records.sparkSession
    log = TimeLog(log_path, RECORD_SCHEMA, "unix_seconds(window_start)")
    slim = records.select("topic", "partition", "offset", F.window("timestamp", window).alias("w"))
    slim = slim.select("topic", "partition", "offset", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))

    def recount(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            log.add_new(batch)
            touched = batch.select("topic", "window_start").distinct()
            filed = log.near(spark, batch).join(touched, ["topic", "window_start"], "left_semi").distinct()
            counts = filed.groupBy("topic", "window_start", "window_end").agg(F.count(F.lit(1)).alias("records"))
            upsert(counts, table, write_name("windows", batch, batch_id))
        finally:
            batch.unpersist()

    ensure_table(spark, table)
    return start(slim.dropna(), checkpoint, recount, output_mode="append", trigger=trigger)
