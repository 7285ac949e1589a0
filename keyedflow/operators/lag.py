"""Replication lag from a write log and a sighting log.

A write log has one row per insert: ``run_id, id, write_ns, site_id``; repeated rows for one
key are copies.  A sighting log has one row each time a reader saw a key at a read site:
``run_id, id, seen_ns, site_id, reader_no``.  Both are keyed by ``(run_id, id)``.

Every operator here reduces by key with map-side combining aggregates (``min``, ``count``)
before joining, so the joins meet one row per key on each side.  Both sides come out of
aggregates hash-partitioned on the same keys, so the join adds no further exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.timeutil import elapsed_ms, epoch_nanos

KEYS = ("run_id", "id")


def distinct_writes(writes: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per written key with its ``write_ns`` and ``site_id`` (copies are equal)."""
    return writes.groupBy(*keys).agg(F.min("write_ns").alias("write_ns"), F.min("site_id").alias("site_id"))


def distinct_sightings(sightings: DataFrame) -> DataFrame:
    """Sighting rows with repeated copies removed."""
    return sightings.select("run_id", "id", "seen_ns", "site_id", "reader_no").distinct()


def first_seen(sightings: DataFrame, keys: Sequence[str] = KEYS, seen_col: str = "seen_ns") -> DataFrame:
    """Earliest sighting per key: ``keys..., first_seen_ns``."""
    return sightings.groupBy(*keys).agg(F.min(seen_col).alias("first_seen_ns"))


def first_seen_with_site(sightings: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Earliest sighting per key and the site that made it (the smallest site on ties)."""
    first = sightings.groupBy(*keys).agg(F.min(F.struct("seen_ns", "site_id")).alias("__f"))
    return first.select(*keys, F.col("__f.seen_ns").alias("first_seen_ns"), F.col("__f.site_id").alias("read_site_id"))


def replication_lag(writes: DataFrame, sightings: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per written and seen key: ``write_ns``, ``first_seen_ns`` and ``lag_ms``, the
    milliseconds from the write to its first sighting (truncated toward zero; negative when
    the reader's clock runs behind).  Sightings of keys never written are ignored."""
    w = distinct_writes(writes, keys).select(*keys, "write_ns")
    joined = w.join(first_seen(sightings, keys), list(keys), "inner")
    return joined.withColumn("lag_ms", elapsed_ms("first_seen_ns", "write_ns"))


def write_lags(writes: DataFrame, sightings: DataFrame, keys: Sequence[str] = KEYS, with_site: bool = False) -> DataFrame:
    """Every distinct write with its lag, null when never seen: ``keys..., write_ns,
    site_id, first_seen_ns, lag_ms`` (plus ``read_site_id`` with ``with_site``)."""
    firsts = first_seen_with_site(sightings, keys) if with_site else first_seen(sightings, keys)
    joined = distinct_writes(writes, keys).join(firsts, list(keys), "left")
    return joined.withColumn("lag_ms", elapsed_ms("first_seen_ns", "write_ns"))


def pending_writes(writes: DataFrame, sightings: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Writes with no sighting at all: ``keys..., write_ns, site_id``."""
    seen = sightings.select(*keys).distinct()
    return distinct_writes(writes, keys).join(seen, list(keys), "left_anti")


def orphan_keys(writes: DataFrame, sightings: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Keys that were sighted or polled but never written, with their distinct sighting
    count and earliest sighting."""
    s = distinct_sightings(sightings)
    per_key = s.groupBy(*keys).agg(F.count(F.lit(1)).alias("sightings"), F.min("seen_ns").alias("first_seen_ns"))
    return per_key.join(writes.select(*keys).distinct(), list(keys), "left_anti")


def sample_keys(
    writes: DataFrame,
    per: Sequence[str] = ("run_id",),
    key: str = "id",
    n: int = 4,
    seed: int = 42,
) -> DataFrame:
    """The ``n`` written keys of each group with the smallest MD5 of ``'<seed>:<group>:<key>'``
    (lower-case hex), ties by key: a seeded, repeatable sample.

    A row-number filter over this window is planned as a per-partition top-``n`` before the
    shuffle, so a large group ships only ``n`` rows per map task."""
    per = list(per)
    distinct = writes.select(*per, key).distinct()
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in per], F.col(key).cast("string"))
    w = Window.partitionBy(*per).orderBy(F.md5(text), F.col(key))
    return distinct.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def stamp_writes(df: DataFrame, at=None, name: str = "write_ns") -> DataFrame:
    """Attach the time of writing as epoch nanoseconds: from the timestamp column ``at`` when
    given, else the time of the query (fixed for one query or micro-batch)."""
    ts = F.current_timestamp() if at is None else (F.col(at) if isinstance(at, str) else at)
    return df.withColumn(name, epoch_nanos(ts))
