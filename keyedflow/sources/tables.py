"""Keyed tables, on plain folders or in a store behind a connector: create-if-absent, upsert and last-write-wins reads.

A keyed table is a folder with one sub-folder per write, ``write=<id>/attempt=<n>``.  An upsert
reduces its rows to one per key and writes them as a new attempt of its write; nothing is ever
deleted.  Replaying a write (a restarted stream batch, a rerun job) adds an attempt with the same
rows, which the last-write-wins read collapses, so the table's content never holds a batch twice.
Reading the table reduces all writes with :func:`keyedflow.operators.latest.latest_by_key` over
the table's ordering columns, then the remaining columns, then the write sequence ``_seq``: data order decides first, so a late,
older version never replaces a newer one, and the result does not depend on batch boundaries.
A table without ordering columns keeps the row of the latest write.  ``compact`` folds all
writes into one when the write count grows.

No storage engine is involved: the folder holds ordinary files (Parquet unless ``fmt`` names another
format) that any Spark job can read, and key filters reach the scan of every write.

A table without a ``path`` lives in an external store that a Spark connector reaches by ``fmt`` and
``options`` and that replaces rows by key, as wide-column and document stores do.  An upsert reads the versions
that the store has of its keys and sends only newer rows, so neither a late batch nor a replayed one
can bring back an older version.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators.latest import latest_by_key

SEQ = "_seq"
WRITE = "write"
ATTEMPT = "attempt"
INIT_WRITE = "init"


def new_attempt() -> int:
    """A fresh, increasing attempt number for a write (nanoseconds since the epoch)."""
    return time.time_ns()


def attempt_path(base: str, name: str, value: str, attempt: int) -> str:
    """``<base>/<name>=<value>/attempt=<attempt>``: a new folder for one attempt of a write."""
    return f"{base.rstrip('/')}/{name}={value}/{ATTEMPT}={attempt}"


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table: its folder, schema, key columns and ordering columns, and the format and options to reach it.

    With an empty ``path`` the options alone tell a connector where the table is; such a table must exist
    and needs ordering columns.
    """

    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.path and not self.order_by:
            raise ValueError("a table in an external store needs ordering columns")

    def write_path(self, write_id: str, attempt: int) -> str:
        return attempt_path(self.path, WRITE, write_id, attempt)


class NullKeyError(ValueError):
    """Rows with a null key column reached a keyed write that rejects them."""


NULL_KEY_MARKER = "keyed write with a null key"


def _stored_schema(table: KeyedTable) -> T.StructType:
    return T.StructType(list(table.schema.fields) + [T.StructField(SEQ, T.LongType())])


def ensure_table(spark: SparkSession, table: KeyedTable) -> None:
    """Create the table, and its parent folders, when absent; an existing table is left
    alone (its rows included)."""
    if table.path:
        empty = spark.createDataFrame([], _stored_schema(table)).coalesce(1)
        empty.write.format(table.fmt).options(**table.options).mode("ignore").save(table.write_path(INIT_WRITE, 0))


def _save(reduced: DataFrame, table: KeyedTable, write_id: str, seq: int, attempt: int) -> None:
    """Store one row per key, as a new attempt of its write or as rows that the store replaces by key."""
    if table.path:
        writer = reduced.withColumn(SEQ, F.lit(seq).cast("long")).write.format(table.fmt).options(**table.options)
        writer.mode("errorifexists").save(table.write_path(write_id, attempt))
        return
    version = F.struct(*table.order_by)
    stored = _load(reduced.sparkSession, table).join(reduced.select(*table.keys), list(table.keys), "left_semi")
    stored = stored.groupBy(*table.keys).agg(F.max(version).alias("__stored"))
    newer = reduced.join(stored, list(table.keys), "left").where(F.col("__stored").isNull() | (version > F.col("__stored")))
    newer.select(*reduced.columns).write.format(table.fmt).options(**table.options).mode("append").save()


def _load(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """All that is stored of a table; for a folder with the write and attempt of each row."""
    reader = spark.read.format(table.fmt).options(**table.options)
    if not table.path:
        return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in table.schema.fields])
    return reader.schema(_stored_schema(table).add(WRITE, T.StringType()).add(ATTEMPT, T.LongType())).load(table.path)


def null_key(table: KeyedTable):
    """True for rows that cannot be placed in the table: a null key or ordering column."""
    cond = F.lit(False)
    for k in tuple(table.keys) + tuple(table.order_by):
        cond = cond | F.col(k).isNull()
    return cond


def upsert(
    df: DataFrame,
    table: KeyedTable,
    write_id: str,
    seq: int | None = None,
    reject_path: str | None = None,
) -> None:
    """Write ``df`` into ``table`` as write ``write_id``; a repeated key replaces its row.

    Rows with a null key (or a null ordering column) go to ``reject_path`` (as Parquet under
    ``write=<write_id>/attempt=<n>``) when given; otherwise they make the write fail with
    :class:`NullKeyError` before any row is committed.  ``seq`` orders writes whose rows tie on the table's ordering columns; it defaults
    to the current time in nanoseconds.
    """
    seq = time.time_ns() if seq is None else seq
    attempt = new_attempt()
    cols = [f.name for f in table.schema.fields]
    rows = df.select(*[F.col(c).cast(table.schema[c].dataType) for c in cols])
    if reject_path is None:
        # Checked while the write runs: a row with a null key fails its task, and so the job,
        # before anything is committed; no separate pass over the input.
        marker = f"{NULL_KEY_MARKER} in write {write_id} to {table.path}"
        good = rows.where(F.when(null_key(table), F.raise_error(F.lit(marker))).isNull())
        try:
            _save(latest_by_key(good, table.keys, table.order_by), table, write_id, seq, attempt)
        except Exception as err:
            if NULL_KEY_MARKER in str(err):
                raise NullKeyError(marker) from err
            raise
        return
    # Rejects and accepted rows are two writes over the same input; callers with an expensive
    # input (a streaming micro-batch) persist it first.
    rows.where(null_key(table)).write.mode("errorifexists").parquet(attempt_path(reject_path, WRITE, write_id, attempt))
    good = rows.where(~null_key(table))
    _save(latest_by_key(good, table.keys, table.order_by), table, write_id, seq, attempt)


def read_table(
    spark: SparkSession, table: KeyedTable, exclude_write: str | None = None, only_keys: DataFrame | None = None
) -> DataFrame:
    """The table's current rows: per key, the last write by its ordering columns.

    ``exclude_write`` leaves one write out (pruned by folder, its files are not read);
    ``only_keys`` (a DataFrame of key columns) restricts the rows before the reduction, so
    only the versions of those keys are shuffled."""
    stored = _load(spark, table)
    if exclude_write is not None:
        stored = stored.where(F.col(WRITE) != F.lit(exclude_write))
    if only_keys is not None:
        stored = stored.join(only_keys.select(*table.keys).distinct(), list(table.keys), "left_semi")
    # With ordering columns the data decides, ties broken on the remaining columns and only
    # then on the write sequence, exactly as inside one write, so the result does not depend
    # on how rows were split into writes.  Without ordering columns the later write wins.
    order = tuple(table.order_by) if table.order_by else (SEQ,)
    latest = latest_by_key(stored.drop(WRITE, ATTEMPT), table.keys, order)
    return latest.drop(SEQ)


def compact(spark: SparkSession, table: KeyedTable, new_path: str) -> KeyedTable:
    """Fold every write of ``table`` into a single write of a new table at ``new_path``."""
    target = replace(table, path=new_path)
    ensure_table(spark, target)
    upsert(read_table(spark, table), target, "compacted", seq=0)
    return target


def write_sorted(df: DataFrame, path: str, sort_by: Sequence[str], partitions: int | None = None) -> None:
    """Write ``df`` to the new folder ``path``, range-partitioned and sorted by ``sort_by``, so each file and row group
    covers a narrow key range and a lookup by key skips the rest through Parquet statistics.
    Without ``partitions`` the shuffle partition setting applies and adaptive execution sizes
    the output files."""
    ranged = df.repartitionByRange(partitions, *sort_by) if partitions else df.repartitionByRange(*sort_by)
    ranged.sortWithinPartitions(*sort_by).write.mode("errorifexists").parquet(path)
