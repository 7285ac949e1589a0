"""Replication lag while writes and sightings are still arriving.

Both logs are streams.  Each micro-batch files its rows in a :class:`~keyedflow.streaming.timelog.TimeLog`,
finds the first sighting of every write that its rows count for anew and upserts it into a keyed table.  A row counts
however late it arrives: a late sighting corrects a lag and withdraws an alert.  Only rows within
``max_lag`` of the batch's own times are read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedflow.functions.timeutil import elapsed_ms
from keyedflow.sources.tables import KeyedTable, ensure_table, read_table, upsert
from keyedflow.streaming.ingest import start, write_name
from keyedflow.streaming.timelog import TimeLog

NANOS_PER_SECOND = 1_000_000_000

EVENT_SCHEMA = T.StructType().add("run_id", "long").add("id", "long").add("seen", "boolean").add("at_ns", "long")
FIRST_SEEN_SCHEMA = T.StructType().add("run_id", "long").add("id", "long").add("write_ns", "long").add("first_seen_ns", "long")


def first_seen_table(path: str) -> KeyedTable:
    """Per write (run_id, id) its time and first sighting so far."""
    return KeyedTable(path, FIRST_SEEN_SCHEMA, ("run_id", "id"))


def _first_seen(events: DataFrame, max_lag_ns: int) -> DataFrame:
    """``run_id, id, write_ns, first_seen_ns`` per distinct write among ``events``."""
    key = ["run_id", "id"]
    writes = events.where("NOT seen").groupBy(*key).agg(F.min("at_ns").alias("write_ns"))
    sightings = events.where("seen").select(*key, "at_ns")
    in_time = F.col("at_ns").between(F.col("write_ns"), F.col("write_ns") + F.lit(max_lag_ns))
    seen = writes.join(sightings, key).where(in_time).groupBy(*key).agg(F.min("at_ns").alias("first_seen_ns"))
    return writes.join(seen, key, "left")


def log_events(writes: DataFrame, sightings: DataFrame) -> DataFrame:
    """Both logs as one stream of events (:data:`EVENT_SCHEMA`), without rows that lack a key or a time."""
    wrote = writes.select("run_id", "id", F.lit(False).alias("seen"), F.col("write_ns").alias("at_ns"))
    saw = sightings.select("run_id", "id", F.lit(True).alias("seen"), F.col("seen_ns").alias("at_ns"))
    return wrote.union(saw).dropna()


def track_first_seen(
    writes: DataFrame,
    sightings: DataFrame,
    table: KeyedTable,
    log_path: str,
    checkpoint: str,
    *,
    max_lag_ns: int = 60 * NANOS_PER_SECOND,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``table`` (see :func:`first_seen_table`) current while both logs stream in.

    A sighting counts from its write's time up to ``max_lag_ns`` later.  Rows without a key or a time
    are left out.  Replayed batches and repeated rows change nothing.
    """
    spark = writes.sparkSession
    log = TimeLog(log_path, EVENT_SCHEMA, f"at_ns div {NANOS_PER_SECOND}")
    reach = -(-max_lag_ns // NANOS_PER_SECOND) + 1

    def correct(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            log.add_new(batch)
            touched = log.near(spark, batch, reach).join(batch.select("run_id", "id").distinct(), ["run_id", "id"], "left_semi")
            # Sightings of other writes read back may lie in periods that were not read.
            new = batch.select(F.col("run_id").alias("_run"), F.col("id").alias("_id"), F.col("at_ns").alias("_at"))
            counts = F.expr(f"run_id = _run AND id = _id AND _at BETWEEN write_ns AND write_ns + {max_lag_ns}")
            upsert(_first_seen(touched, max_lag_ns).join(new, counts, "left_semi"), table, write_name("lag", batch, batch_id))
        finally:
            batch.unpersist()

    ensure_table(spark, table)
    return start(log_events(writes, sightings), checkpoint, correct, output_mode="append", trigger=trigger)


def lags(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """``run_id, id, write_ns, first_seen_ns, lag_ms`` per write; the last two are null if it was not seen in time."""
    return read_table(spark, table).withColumn("lag_ms", elapsed_ms("first_seen_ns", "write_ns"))


def overdue(spark: SparkSession, table: KeyedTable, threshold_ns: int = NANOS_PER_SECOND, as_of_ns: int | None = None) -> DataFrame:
    """``run_id, id, write_ns, deadline_ns`` of writes not seen within ``threshold_ns``.

    With ``as_of_ns`` only deadlines up to that time raise an alert; without it all do, as at the end of input.
    """
    deadline = F.col("write_ns") + F.lit(threshold_ns)
    late = F.col("first_seen_ns").isNull() | (F.col("first_seen_ns") > deadline)
    alerts = read_table(spark, table).where(late).select("run_id", "id", "write_ns", deadline.alias("deadline_ns"))
    return alerts if as_of_ns is None else alerts.where(F.col("deadline_ns") <= F.lit(as_of_ns))
