"""CSV reading files: typing, quarantine, file inventory and reports over the keyed table.

``reading_files`` has one row per landed file (``file_path, modified_at, size_bytes, body``).
Lines are typed with :mod:`keyedflow.functions.csvlines`.  The keyed readings table holds one
row per ``(entry_date, buck_line_nbr)``: the last write, ordering files by
``(modified_at, file_path)`` and lines by their position in the file.  The batch jobs here build
that table with the same rule the streaming ingest applies (:mod:`keyedflow.streaming.ingest`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.csvlines import KEY_COLUMNS, READING_COLUMNS, data_lines, parse_readings, reject_reason, with_cells
from keyedflow.functions.timeutil import MICROS_PER_HOUR, floor_div, utc_date
from keyedflow.operators.latest import latest_by_key
from keyedflow.operators.sequence import neighbour
from keyedflow.operators.stats import approx_percentiles, top_k_per_group
from keyedflow.sources.tables import read_table, upsert
from keyedflow.streaming.ingest import readings_keyed_table
from keyedflow.workspace import new_work_dir, table_path

FILE_ORDER = ("modified_at", "file_path", "line_no")


def read_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "reading_files"))


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Typed lines whose key columns are both present."""
    return lines.where(F.col("entry_date").isNotNull() & F.col("buck_line_nbr").isNotNull())


def readings_table(files: DataFrame) -> DataFrame:
    """The keyed readings table: per key, the last line by file time, file path and line."""
    lines = keyed_lines(parse_readings(files.select("file_path", "modified_at", "body")))
    latest = latest_by_key(lines.select(*READING_COLUMNS, *FILE_ORDER), list(KEY_COLUMNS), list(FILE_ORDER))
    return latest.select(*READING_COLUMNS)


# --- jobs -------------------------------------------------------------------------------------


def reading_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank data line of every file typed by the five-column schema."""
    files = read_reading_files(spark, data_dir).select("file_path", "body")
    return parse_readings(files).select("file_path", "line_no", *READING_COLUMNS)


def reading_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not type cleanly, with the first reason, also written to a quarantine
    folder partitioned by reason."""
    files = read_reading_files(spark, data_dir).select("file_path", "body")
    lines = with_cells(data_lines(files))
    rejects = lines.withColumn("reason", reject_reason(F.col("__cells"))).where(F.col("reason").isNotNull())
    rejects = rejects.select("file_path", "line_no", "line", "reason")
    out = new_work_dir(spark, "reading_rejects")
    rejects.write.partitionBy("reason").parquet(out)
    return spark.read.parquet(out).select("file_path", "line_no", "line", "reason")


def reading_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: data lines, lines that gave a keyed row, distinct keys and the date span."""
    files = read_reading_files(spark, data_dir)
    lines = parse_readings(files.select("file_path", "body"))
    keyed = F.col("entry_date").isNotNull() & F.col("buck_line_nbr").isNotNull()
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(keyed, F.lit(1))).alias("keyed_rows"),
        F.count_distinct(F.when(keyed, F.struct(*KEY_COLUMNS))).alias("distinct_keys"),
        F.min(F.when(keyed, F.col("entry_date"))).alias("min_entry_date"),
        F.max(F.when(keyed, F.col("entry_date"))).alias("max_entry_date"),
    )
    zero = F.lit(0).cast("long")
    return files.select("file_path", "modified_at").join(per_file, "file_path", "left").select(
        "file_path",
        "modified_at",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("keyed_rows", zero).alias("keyed_rows"),
        F.coalesce("distinct_keys", zero).alias("distinct_keys"),
        "min_entry_date",
        "max_entry_date",
    )


def reading_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose body equals an earlier file's, with the earliest such file.

    Bodies are known by their SHA-256 and length, so none of them is ever shuffled."""
    body = [F.sha2(F.encode("body", "UTF-8"), 256).alias("digest"), F.length("body").alias("length")]
    files = read_reading_files(spark, data_dir).select("file_path", "modified_at", *body)
    first = files.groupBy("digest", "length").agg(F.min(F.struct("modified_at", "file_path"))["file_path"].alias("original_path"))
    return files.join(first, ["digest", "length"]).where("file_path != original_path").select("file_path", "modified_at", "original_path")


def reading_late_arrivals(spark: SparkSession, data_dir: str, days: int = 2) -> DataFrame:
    """Keyed lines whose date lies more than ``days`` before the UTC date of their file."""
    files = read_reading_files(spark, data_dir).select("file_path", "modified_at", "body")
    lines = keyed_lines(parse_readings(files))
    late = F.datediff(utc_date("modified_at"), F.col("entry_date"))
    return lines.withColumn("days_late", late.cast("int")).where(F.col("days_late") > days).select(
        "file_path", "line_no", "entry_date", "buck_line_nbr", "days_late"
    )


def reading_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily row count and value totals over the keyed readings table."""
    table = readings_table(read_reading_files(spark, data_dir))
    return table.groupBy("entry_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        *[F.sum(F.col(v).cast("long")).alias(f"{v}_sum") for v in ("value1", "value2", "value3")],
    )


def reading_line_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling value1 total per bucket line over the keyed readings table.

    The table holds one row per line and day, so a line's window never exceeds its number
    of days, however many raw lines it had."""
    table = readings_table(read_reading_files(spark, data_dir))
    w = Window.partitionBy("buck_line_nbr").orderBy(F.unix_date("entry_date")).rangeBetween(-6, 0)
    return table.select("buck_line_nbr", "entry_date", "value1", F.sum(F.col("value1").cast("long")).over(w).alias("value1_7d"))


def reading_top_lines_per_day(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` bucket lines with the highest value1 on each day."""
    table = readings_table(read_reading_files(spark, data_dir)).where(F.col("value1").isNotNull())
    top = top_k_per_group(table, ["entry_date"], [F.col("value1").desc(), F.col("buck_line_nbr").asc()], k)
    return top.select("entry_date", F.col("rank").cast("int"), "buck_line_nbr", "value1")


def reading_value_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value1 per day."""
    table = readings_table(read_reading_files(spark, data_dir)).where(F.col("value1").isNotNull())
    q = table.groupBy("entry_date").agg(approx_percentiles("value1", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("entry_date", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def reading_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of corrections: every keyed line whose three values differ (nulls compared as
    values) from the previous write of the same key, in write order (file time, file path,
    line).  The first write of a key is listed with null previous values."""
    lines = keyed_lines(parse_readings(read_reading_files(spark, data_dir).select("file_path", "modified_at", "body")))
    lines = lines.select(*KEY_COLUMNS, *FILE_ORDER, "value1", "value2", "value3")
    values = ["value1", "value2", "value3"]
    hour = floor_div(F.unix_micros("modified_at"), MICROS_PER_HOUR)
    with_prev = neighbour(lines, list(KEY_COLUMNS), list(FILE_ORDER), hour, values, "prev", "prev_")
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"prev_{v}"))
    changed = with_prev.where(~F.col("prev_exists") | ~same)
    return changed.select(*KEY_COLUMNS, "file_path", "line_no", "modified_at", *values, *[f"prev_{v}" for v in values])


def reading_restatement_report(spark: SparkSession, data_dir: str, days: int = 2) -> DataFrame:
    """How far each day's readings moved after they were published, ``days`` after the day itself.

    The published row of a key is its last line among the files that had landed by then, the current one its last
    line of all.  Both come from one aggregation, so every file is parsed once."""
    lines = keyed_lines(parse_readings(read_reading_files(spark, data_dir).select("file_path", "modified_at", "body")))
    values = [c for c in READING_COLUMNS if c not in KEY_COLUMNS]
    version = F.struct(*FILE_ORDER, F.struct(*values).alias("row"))
    in_time = utc_date("modified_at") <= F.date_add("entry_date", days)
    keys = lines.groupBy(*KEY_COLUMNS).agg(F.max(version).alias("now"), F.max(F.when(in_time, version)).alias("then"))
    published = F.col("then").isNotNull()
    restated = published & (F.col("then.row") != F.col("now.row"))
    return keys.groupBy("entry_date").agg(
        F.count_if(published).alias("published_lines"),
        F.count_if(~published).alias("added_lines"),
        F.count_if(restated).alias("restated_lines"),
        F.sum(F.col("then.row.value1").cast("long")).alias("published_value1_sum"),
        F.sum(F.col("now.row.value1").cast("long")).alias("current_value1_sum"),
    )


def roll_back(table: DataFrame, files: DataFrame, withdrawn: Column) -> DataFrame:
    """What taking files out of the keyed readings table changes: per row that came from a withdrawn file, the
    last line that the other files have for its key (``action`` restored) or nulls (``removed``).

    ``withdrawn`` is a condition on ``file_path`` and ``modified_at``.  The other files are read again, since a keyed
    table need not hold what was overwritten; only their lines of these keys are shuffled."""
    taken = table.where(withdrawn).select(*KEY_COLUMNS)
    lines = keyed_lines(parse_readings(files.where(~withdrawn).select("file_path", "modified_at", "body")))
    lines = lines.select(*READING_COLUMNS, *FILE_ORDER).join(taken, list(KEY_COLUMNS), "left_semi")
    found = taken.join(latest_by_key(lines, list(KEY_COLUMNS), list(FILE_ORDER)), list(KEY_COLUMNS), "left")
    return found.withColumn("action", F.when(F.col("file_path").isNull(), "removed").otherwise("restored"))


#: The first and last day of the uploads to take back, unless told otherwise.
FAULTY_DAYS = (date(2026, 2, 9), date(2026, 2, 15))


def reading_upload_rollback(spark: SparkSession, data_dir: str, days: tuple[date, date] = FAULTY_DAYS) -> DataFrame:
    """Take the uploads of some days back out of the readings table, and list the rows that this removed or restored.

    Tables only ever grow, so the state after the rollback becomes a new table beside the old one, as when a table is compacted."""
    root = new_work_dir(spark, "reading_upload_rollback")
    files = read_reading_files(spark, data_dir)
    table, after = readings_keyed_table(f"{root}/table"), readings_keyed_table(f"{root}/table_after")
    upsert(keyed_lines(parse_readings(files.select("file_path", "modified_at", "body"))), table, "load", seq=0)
    withdrawn = utc_date("modified_at").between(*[F.lit(d) for d in days])
    before = read_table(spark, table)
    roll_back(before, files, withdrawn).write.parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    restored = changes.where("action = 'restored'").select(*before.columns)
    upsert(before.where(~withdrawn).unionByName(restored), after, "rollback", seq=0)
    return changes.select(*KEY_COLUMNS, "action", *[c for c in READING_COLUMNS if c not in KEY_COLUMNS])
