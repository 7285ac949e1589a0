"""Alerts for writes that are not replicated in time, each sent once, and withdrawn if a late sighting proves one wrong.

The stream's clock is the greatest time delivered so far.  An alert stands for every delivered write whose
deadline lies before the clock and that no delivered sighting shows in time.  The clock never goes back and a write
in time stays so, which is why a batch's notices are just the difference between what stands after it and what stood
before it: no list of sent notices is kept, and a replayed batch finds the same ones again.

Of all delivered rows only those that can still decide something are filed: each write once, the sightings that put it in
time, and sightings whose write has not been found.  Redelivered logs therefore take no more room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyedflow.sources.tables import attempt_path, new_attempt
from keyedflow.streaming.ingest import read_batches, start, write_name
from keyedflow.streaming.lag import EVENT_SCHEMA, NANOS_PER_SECOND, log_events
from keyedflow.streaming.timelog import TimeLog

FILED_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("batch", T.LongType())])
NOTICE_SCHEMA = (
    T.StructType().add("run_id", "long").add("id", "long").add("notice", "string").add("delivery", "integer")
    .add("write_ns", "long").add("deadline_ns", "long")
)
KEY = ["run_id", "id"]


def _clock_path(checkpoint: str, batch_id: int) -> str:
    return f"{checkpoint}/clock/{batch_id}"


def _clock_before(spark: SparkSession, checkpoint: str, batch_id: int) -> int | None:
    """The greatest time delivered before a batch, or None if there was none."""
    if batch_id == 0:
        return None
    return spark.read.schema("clock long").parquet(_clock_path(checkpoint, batch_id - 1)).agg(F.max("clock")).first()[0]


def _write_states(events: DataFrame, threshold_ns: int) -> DataFrame:
    """Per write its time and the batches that brought it (``arrived``) and first showed it in time (``in_time``)."""
    writes = events.where("NOT seen").groupBy(*KEY).agg(F.min("at_ns").alias("write_ns"), F.min("batch").alias("arrived"))
    sightings = events.where("seen").select(*KEY, "at_ns", "batch")
    counts = F.col("at_ns").between(F.col("write_ns"), F.col("write_ns") + F.lit(threshold_ns))
    seen = writes.join(sightings, KEY).where(counts).groupBy(*KEY).agg(F.min("batch").alias("in_time"))
    return writes.join(seen, KEY, "left")


def _notices(states: DataFrame, batch_id: int, before: int | None, now: int | None, threshold_ns: int) -> DataFrame:
    """What changes between the alerts that stood before a batch and those that stand after it."""
    deadline = F.col("write_ns") + F.lit(threshold_ns)
    in_time = F.coalesce("in_time", F.lit(batch_id + 1))
    stood = (F.col("arrived") < batch_id) & (in_time >= batch_id) & F.coalesce(deadline < F.lit(before), F.lit(False))
    stands = (in_time > batch_id) & F.coalesce(deadline < F.lit(now), F.lit(False))
    notice = F.when(stands & ~stood, "alert").when(stood & ~stands, "withdrawal")
    delivery = F.lit(batch_id + 1).cast("int")
    found = states.select(*KEY, notice.alias("notice"), delivery.alias("delivery"), "write_ns", deadline.alias("deadline_ns"))
    return found.where(F.col("notice").isNotNull())


def _worth_filing(events: DataFrame, states: DataFrame, batch_id: int, threshold_ns: int) -> DataFrame:
    """A batch's new rows without sightings that cannot change the state of their write any more."""
    counts = F.col("at_ns").between(F.col("write_ns"), F.col("write_ns") + F.lit(threshold_ns)) & (F.col("in_time") == batch_id)
    new = events.where(F.col("batch") == batch_id).join(states, KEY, "left")
    return new.where(~F.col("seen") | F.col("write_ns").isNull() | counts).select(*FILED_SCHEMA.fieldNames())


def notify_overdue(
    writes: DataFrame,
    sightings: DataFrame,
    notices_path: str,
    checkpoint: str,
    *,
    threshold_ns: int = NANOS_PER_SECOND,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Send an ``alert`` for each write not seen within ``threshold_ns``, and a ``withdrawal`` if a sighting
    that was held up shows that it was; read them with :func:`read_notices`.

    Rows without a key or a time are left out; copies of a row count once.  All that the stream remembers lies
    under ``checkpoint``.
    """
    spark = writes.sparkSession
    log = TimeLog(f"{checkpoint}/filed", FILED_SCHEMA, f"at_ns div {NANOS_PER_SECOND}")
    reach = -(-threshold_ns // NANOS_PER_SECOND) + 1

    def known(batch: DataFrame, batch_id: int, before: int | None, now: int | None) -> DataFrame:
        """Filed rows of the batch's keys and of writes whose deadline the clock passes with this batch."""
        if before is None:
            return spark.createDataFrame([], FILED_SCHEMA)
        span = (before // NANOS_PER_SECOND - reach, now // NANOS_PER_SECOND)
        filed = log.near(spark, batch, reach, span).where(F.col("batch") < batch_id)
        passed = (F.col("at_ns") + F.lit(threshold_ns)).between(before, now)
        keys = batch.select(*KEY).union(filed.where(~F.col("seen") & passed).select(*KEY)).distinct()
        return filed.join(keys, KEY, "left_semi")

    def send(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before = _clock_before(spark, checkpoint, batch_id)
            now = max((t for t in (before, batch.agg(F.max("at_ns")).first()[0]) if t is not None), default=None)
            rows = known(batch, batch_id, before, now).unionByName(batch.withColumn("batch", F.lit(batch_id).cast("long")))
            events = rows.groupBy(*EVENT_SCHEMA.fieldNames()).agg(F.min("batch").alias("batch"))
            states = _write_states(events, threshold_ns)
            out = attempt_path(notices_path, "batch", write_name("notices", batch, batch_id), new_attempt())
            _notices(states, batch_id, before, now, threshold_ns).write.mode("errorifexists").parquet(out)
            log.add(_worth_filing(events, states, batch_id, threshold_ns))
            spark.createDataFrame([(now,)], "clock long").coalesce(1).write.mode("append").parquet(_clock_path(checkpoint, batch_id))
        finally:
            batch.unpersist()

    return start(log_events(writes, sightings), checkpoint, send, output_mode="append", trigger=trigger)


def read_notices(spark: SparkSession, notices_path: str) -> DataFrame:
    """``run_id, id, notice, delivery, write_ns, deadline_ns``: every notice once; ``delivery`` counts batches from 1."""
    return read_batches(spark, notices_path, NOTICE_SCHEMA)
