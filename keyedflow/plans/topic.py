"""Reports over the person topic: parsing, quarantine, quality, history and topic hygiene.

``topic_messages`` holds records as a message source delivers them, with the envelope
``key, value, topic, partition, offset, timestamp, timestampType``.  A record is identified by
``(topic, partition, offset)``; redelivered copies are equal there and count once.  Person
payloads are parsed by :func:`keyedflow.functions.messages.parse_json`.

Per-partition order questions (offset gaps, late records) and per-person histories use the
bucketed neighbour operators, so a hot partition or a hot first name is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.messages import (
    ENVELOPE_SCHEMA,
    PERSON_SCHEMA,
    PERSON_TOPIC,
    RECORD_ID,
    parse_json,
    person_messages,
    reject_reason,
)
from keyedflow.functions.timeutil import MICROS_PER_HOUR, epoch_nanos, floor_div, floor_timestamp, trunc_div, utc_date
from keyedflow.operators.latest import latest_by_key
from keyedflow.operators.sequence import neighbour, running_max_before, value_runs_missing
from keyedflow.operators.stats import approx_distinct
from keyedflow.sources.topic import write_topic
from keyedflow.workspace import new_work_dir, table_path

OFFSET_BUCKET = 1 << 16
PERSON_ORDER = ["timestamp", "partition", "offset"]


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "topic_messages"))


def distinct_records(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record: the columns needed, with redelivered copies removed.  Copies are
    equal in every column, so a hash distinct over the pruned columns is enough."""
    cols = columns or messages.columns
    return messages.select(*cols).distinct()


def person_records(messages: DataFrame, topic: str = PERSON_TOPIC, keep: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Records of the person topic, with ``value_text`` and the three parsed person fields.
    ``keep`` lists the envelope columns to carry.  With ``dedupe`` redelivered copies count
    once; results that copies cannot change (distinct counts, latest per key) skip that
    shuffle."""
    keep = keep or ["partition", "offset", "timestamp"]
    cols = sorted(set(keep) | {"partition", "offset", "value"})
    mine = messages.where(F.col("topic") == F.lit(topic))
    recs = distinct_records(mine, cols) if dedupe else mine.select(*cols)
    parsed = recs.withColumn("value_text", F.col("value").cast("string")).withColumn("__p", parse_json("value_text", PERSON_SCHEMA))
    return parsed.select(*keep, "value", "value_text", *[F.col(f"__p.{f.name}").alias(f.name) for f in PERSON_SCHEMA.fields])


def accepted_persons(messages: DataFrame, keep: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Person records with a non-null first name (the ones an ingest keys)."""
    return person_records(messages, keep=keep, dedupe=dedupe).where(F.col("firstname").isNotNull())


# --- jobs -------------------------------------------------------------------------------------


def person_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person-topic record decoded and parsed into the three person fields."""
    return person_records(read_messages(spark, data_dir), keep=["partition", "offset"]).select(
        "partition", "offset", "value_text", "firstname", "lastname", "birthdate"
    )


def person_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-topic records that give no keyed row, with the first reason that applies."""
    recs = person_records(read_messages(spark, data_dir), keep=["partition", "offset"])
    rejected = recs.where(F.col("firstname").isNull())
    return rejected.select("partition", "offset", "value_text", reject_reason("value", "value_text").alias("reason"))


def person_parse_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, partial and rejected person records per UTC hour of record time."""
    recs = person_records(read_messages(spark, data_dir), keep=["partition", "offset", "timestamp"])
    has_first = F.col("firstname").isNotNull()
    complete = has_first & F.col("lastname").isNotNull() & F.col("birthdate").isNotNull()
    per_hour = recs.groupBy(floor_timestamp("timestamp", MICROS_PER_HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(complete, F.lit(1))).alias("complete"),
        F.count(F.when(has_first & ~complete, F.lit(1))).alias("partial"),
        F.count(F.when(~has_first, F.lit(1))).alias("rejected"),
    )
    return per_hour


def top_person_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` first names with the most accepted records (ties by first name)."""
    counts = accepted_persons(read_messages(spark, data_dir), keep=["partition", "offset"]).groupBy("firstname").agg(
        F.count(F.lit(1)).alias("records")
    )
    top = counts.orderBy(F.col("records").desc(), F.col("firstname").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("firstname").asc())))
    return ranked.select(F.col("rank").cast("int"), "firstname", "records")


def approx_distinct_persons_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct first names per UTC day of record time."""
    recs = accepted_persons(read_messages(spark, data_dir), keep=["partition", "offset", "timestamp"], dedupe=False)
    return recs.groupBy(utc_date("timestamp").alias("day")).agg(
        approx_distinct("firstname", rsd).cast("double").alias("persons_estimate")
    )


_BIRTHDATE_TEXT = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def birthdate_ok(text: str) -> F.Column:
    """Null for null text; true for ``yyyy/MM/dd HH:mm:ss`` naming a real date and time."""
    c = F.col(text)
    real_date = F.try_to_date(F.substring(c, 1, 10), "yyyy/MM/dd").isNotNull()
    return F.when(c.isNotNull(), c.rlike(_BIRTHDATE_TEXT) & F.coalesce(real_date, F.lit(False)))


def person_birthdate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted person records with a flag for birthdates outside the producer's layout."""
    recs = accepted_persons(read_messages(spark, data_dir), keep=["partition", "offset"])
    return recs.select("partition", "offset", "firstname", "birthdate", birthdate_ok("birthdate").alias("birthdate_ok"))


def person_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of last name or birth date per first name, with when it took effect and
    when the next change ended it."""
    recs = accepted_persons(read_messages(spark, data_dir), keep=PERSON_ORDER).select(
        "firstname", *PERSON_ORDER, "lastname", "birthdate"
    )
    hour = floor_div(F.unix_micros("timestamp"), MICROS_PER_HOUR)
    with_prev = neighbour(recs, ["firstname"], PERSON_ORDER, hour, ["lastname", "birthdate"], "prev", "p_")
    same = F.col("lastname").eqNullSafe(F.col("p_lastname")) & F.col("birthdate").eqNullSafe(F.col("p_birthdate"))
    changes = with_prev.where(~F.col("p_exists") | ~same).select("firstname", *PERSON_ORDER, "lastname", "birthdate")
    with_next = neighbour(changes, ["firstname"], PERSON_ORDER, hour, ["timestamp"], "next", "n_")
    return with_next.select(
        "firstname",
        "partition",
        "offset",
        "lastname",
        "birthdate",
        F.col("timestamp").alias("valid_from"),
        F.col("n_timestamp").alias("valid_to"),
    )


def topic_log_compaction(spark: SparkSession, data_dir: str, topic: str = PERSON_TOPIC) -> DataFrame:
    """The person topic as log compaction leaves it: per partition and key the record with the
    greatest offset, keys whose last record is a tombstone removed."""
    # Copies of a record are equal, so the latest-per-key reduction needs no separate dedupe.
    recs = read_messages(spark, data_dir).where((F.col("topic") == F.lit(topic)) & F.col("key").isNotNull())
    last = latest_by_key(recs.select("partition", "key", "offset", "timestamp", "value"), ["partition", "key"], ["offset"])
    return last.where(F.col("value").isNotNull()).select("partition", "key", "offset", "timestamp", "value")


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: rows, records, redeliveries, offset range and lost offsets,
    time range and records with a null key or value."""
    per_record = read_messages(spark, data_dir).groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("timestamp"),
        F.max(F.col("key").isNull().cast("int")).alias("null_key"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
    )
    per_part = per_record.groupBy("topic", "partition").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum("null_key").cast("long").alias("null_keys"),
        F.sum("null_value").cast("long").alias("null_values"),
    )
    return per_part.select(
        "topic",
        "partition",
        F.col("row_count").cast("long"),
        "records",
        (F.col("row_count") - F.col("records")).cast("long").alias("redelivered"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "first_ts",
        "last_ts",
        "null_keys",
        "null_values",
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing inside each topic partition."""
    offsets = read_messages(spark, data_dir).select("topic", "partition", "offset")
    return value_runs_missing(offsets, ["topic", "partition"], "offset", OFFSET_BUCKET).select(
        "topic", "partition", "gap_start", "gap_end", "missing"
    )


def late_message_report(spark: SparkSession, data_dir: str, threshold_ms: int = 60_000) -> DataFrame:
    """Records whose time runs more than ``threshold_ms`` behind the latest time of the
    records before them in the same partition."""
    recs = distinct_records(read_messages(spark, data_dir), ["topic", "partition", "offset", "timestamp"])
    high = running_max_before(recs, ["topic", "partition"], ["offset"], floor_div("offset", OFFSET_BUCKET), "timestamp", "high_ts")
    lateness = trunc_div(F.unix_micros("high_ts") - F.unix_micros("timestamp"), 1000)
    return (
        high.withColumn("lateness_ms", lateness)
        .where(F.col("lateness_ms") > F.lit(threshold_ms))
        .select("topic", "partition", "offset", "timestamp", "lateness_ms")
    )


def message_write_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's write time as epoch nanoseconds."""
    recs = distinct_records(read_messages(spark, data_dir), ["topic", "partition", "offset", "timestamp"])
    return recs.select("topic", "partition", "offset", epoch_nanos("timestamp").alias("write_ns"))


def person_topic_publish(spark: SparkSession, data_dir: str, topic: str = PERSON_TOPIC) -> DataFrame:
    """Publish every person as a keyed compact JSON message to the person topic (offline: an
    envelope folder); the job fails unless every record was delivered.  Returns the delivered
    ``key, value, topic`` as text."""
    persons = spark.read.parquet(table_path(data_dir, "persons"))
    target = f"{new_work_dir(spark, 'person_topic_publish')}/topic"
    write_topic(person_messages(persons, topic), target)
    published = spark.read.schema(ENVELOPE_SCHEMA).parquet(target)
    return published.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "topic")


def person_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """First names whose accepted records carry more than one distinct (lastname, birthdate)
    pair (nulls compared as values): keys where a last-write-wins table by first name
    overwrites what may be different people.  ``records`` counts the name's distinct records,
    ``variants`` its distinct pairs."""
    recs = accepted_persons(read_messages(spark, data_dir), keep=["partition", "offset"])
    per_name = recs.groupBy("firstname").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct("lastname", "birthdate")).alias("variants"),
    )
    return per_name.where(F.col("variants") > 1)
