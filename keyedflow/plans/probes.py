"""Replication-lag probe reports over the write log and the sighting log.

``probe_writes`` (``run_id, id, write_ns, site_id``) logs each insert of a probe run at a write
site; ``probe_sightings`` (``run_id, id, seen_ns, site_id, reader_no``) logs each time a reader at
a read site saw, or polled for, a key.  ``sites`` names the data centres.  The lag of a write is
``(first sighting - write) div 1,000,000`` milliseconds, truncated toward zero, negative when a
reader's clock runs behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.timeutil import MICROS_PER_MINUTE, elapsed_ms, floor_div, floor_timestamp, nanos_to_timestamp
from keyedflow.operators import lag as L
from keyedflow.operators.exposure import longest_open, peak_open
from keyedflow.operators.incidents import incidents
from keyedflow.operators.lookup import lookup_many
from keyedflow.operators.sequence import neighbour, value_runs_missing
from keyedflow.operators.stats import approx_percentiles, nearest_rank_percentiles, power_of_two_bucket, top_k_per_group
from keyedflow.sources.tables import KeyedTable, ensure_table, read_table, upsert
from keyedflow.workspace import new_work_dir, table_path

KEYS = ["run_id", "id"]
NANOS_PER_MINUTE = 60_000_000_000
ID_BUCKET = 1 << 16


def read_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "probe_writes"))


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "probe_sightings"))


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "sites"))


def _name_sites(df: DataFrame, sites: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """Replace site id columns by site names (null when the id is unknown).  Applied after
    aggregation, so it joins a handful of rows with the site list."""
    out = df
    for id_col, name_col in pairs.items():
        names = sites.select(F.col("site_id").alias(id_col), F.col("site_name").alias(name_col))
        out = out.join(names, id_col, "left").drop(id_col)
    return out


# --- jobs -------------------------------------------------------------------------------------


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seen write, the milliseconds from the write to its first sighting."""
    return L.replication_lag(read_writes(spark, data_dir), read_sightings(spark, data_dir)).select(
        "run_id", "id", "write_ns", "first_seen_ns", "lag_ms"
    )


def pending_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes no reader has seen."""
    return L.pending_writes(read_writes(spark, data_dir), read_sightings(spark, data_dir)).select(
        "run_id", "id", "write_ns", "site_id"
    )


def first_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest sighting of every sighted key, written or not, and its distinct sightings."""
    s = L.distinct_sightings(read_sightings(spark, data_dir))
    return s.groupBy(*KEYS).agg(F.min("seen_ns").alias("first_seen_ns"), F.count(F.lit(1)).alias("sightings"))


def lag_elapsed_per_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed milliseconds from the write to every distinct sighting of a written key."""
    w = L.distinct_writes(read_writes(spark, data_dir)).select(*KEYS, "write_ns")
    s = L.distinct_sightings(read_sightings(spark, data_dir))
    return s.join(w, KEYS, "inner").select(
        *KEYS, "seen_ns", "site_id", "reader_no", elapsed_ms("seen_ns", "write_ns").alias("elapsed_ms")
    )


def sighting_write_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored write time of every key the readers asked about; null when never written."""
    w = L.distinct_writes(read_writes(spark, data_dir)).select(*KEYS, "write_ns")
    return lookup_many(w, read_sightings(spark, data_dir), KEYS, ["write_ns"])


def orphan_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys sighted or polled for that no write produced."""
    return L.orphan_keys(read_writes(spark, data_dir), read_sightings(spark, data_dir)).select(
        *KEYS, "sightings", "first_seen_ns"
    )


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per write site and read site: sightings of written keys, how many precede their
    write, and the smallest elapsed nanoseconds."""
    w = L.distinct_writes(read_writes(spark, data_dir)).select(*KEYS, "write_ns", F.col("site_id").alias("w_site"))
    s = L.distinct_sightings(read_sightings(spark, data_dir)).select(*KEYS, "seen_ns", F.col("site_id").alias("r_site"))
    diff = F.col("seen_ns") - F.col("write_ns")
    per_pair = s.join(w, KEYS, "inner").groupBy("w_site", "r_site").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count(F.when(diff < 0, F.lit(1))).alias("early"),
        F.min(diff).alias("min_elapsed_ns"),
    )
    named = _name_sites(per_pair, read_sites(spark, data_dir), {"w_site": "write_site", "r_site": "read_site"})
    return named.select("write_site", "read_site", "sightings", "early", "min_elapsed_ns")


def write_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of ids each probe run skipped between 1 and its greatest written id."""
    return value_runs_missing(read_writes(spark, data_dir), ["run_id"], "id", ID_BUCKET, start_at=1).select(
        "run_id", "gap_start", "gap_end", "missing"
    )


def write_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pacing of each run: writes, first and last write time, and the spacing between
    consecutive writes in ``(write_ns, id)`` order."""
    w = L.distinct_writes(read_writes(spark, data_dir)).select("run_id", "id", "write_ns")
    with_prev = neighbour(w, ["run_id"], ["write_ns", "id"], floor_div("write_ns", NANOS_PER_MINUTE), ["write_ns"], "prev", "p_")
    gap = F.when(F.col("p_exists"), F.col("write_ns") - F.col("p_write_ns"))
    per_run = with_prev.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("write_ns").alias("first_write_ns"),
        F.max("write_ns").alias("last_write_ns"),
        F.min(gap).alias("min_gap_ns"),
        F.max(gap).alias("max_gap_ns"),
    )
    mean = F.when(
        F.col("writes") > 1, (F.col("last_write_ns") - F.col("first_write_ns")).cast("double") / (F.col("writes") - 1)
    )
    return per_run.withColumn("mean_gap_ns", mean)


def sighting_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seen write: distinct readers, distinct sightings and the spread between the first
    and last sighting in milliseconds."""
    written = read_writes(spark, data_dir).select(*KEYS).distinct()
    s = L.distinct_sightings(read_sightings(spark, data_dir)).join(written, KEYS, "left_semi")
    per = s.groupBy(*KEYS).agg(
        F.countDistinct("site_id", "reader_no").alias("readers"),
        F.count(F.lit(1)).alias("sightings"),
        F.min("seen_ns").alias("__lo"),
        F.max("seen_ns").alias("__hi"),
    )
    return per.select(*KEYS, "readers", "sightings", elapsed_ms("__hi", "__lo").alias("spread_ms"))


def _seen_lags(spark: SparkSession, data_dir: str, with_site: bool = False) -> DataFrame:
    lags = L.write_lags(read_writes(spark, data_dir), read_sightings(spark, data_dir), with_site=with_site)
    return lags.where(F.col("lag_ms").isNotNull())


def lag_summary_by_site_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag distribution per write site and read site (the site of the first sighting):
    counts, extremes, mean and exact nearest-rank percentiles."""
    lags = _seen_lags(spark, data_dir, with_site=True).select(
        F.col("site_id").alias("w_site"), F.col("read_site_id").alias("r_site"), "lag_ms"
    )
    group = ["w_site", "r_site"]
    stats = nearest_rank_percentiles(lags, group, "lag_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, summary=True)
    stats = stats.withColumnsRenamed({"n": "writes", "min": "min_lag_ms", "max": "max_lag_ms", "mean": "mean_lag_ms"})
    named = _name_sites(stats, read_sites(spark, data_dir), {"w_site": "write_site", "r_site": "read_site"})
    return named.select(
        "write_site", "read_site", "writes", "min_lag_ms", "max_lag_ms", "mean_lag_ms", "p50_ms", "p95_ms", "p99_ms"
    )


def lag_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate lag percentiles per read site from mergeable quantile sketches."""
    lags = _seen_lags(spark, data_dir, with_site=True)
    q = lags.groupBy(F.col("read_site_id")).agg(
        F.count(F.lit(1)).alias("writes"), approx_percentiles("lag_ms", [0.5, 0.95, 0.99], accuracy).alias("q")
    )
    return q.select("read_site_id", "writes", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])])


def lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seen writes per power-of-two millisecond lag bucket."""
    lags = _seen_lags(spark, data_dir)
    return lags.groupBy(power_of_two_bucket("lag_ms").alias("bucket_lo_ms")).agg(F.count(F.lit(1)).alias("writes"))


def lag_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC minute of write time and write site: writes, seen, pending, mean and worst lag."""
    lags = L.write_lags(read_writes(spark, data_dir), read_sightings(spark, data_dir))
    minute = floor_timestamp(nanos_to_timestamp("write_ns"), MICROS_PER_MINUTE)
    per = lags.groupBy(minute.alias("minute_start"), F.col("site_id")).agg(
        F.count(F.lit(1)).alias("writes"),
        F.count("lag_ms").alias("seen"),
        F.avg("lag_ms").alias("mean_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    return per.select(
        "minute_start", "site_id", "writes", "seen", (F.col("writes") - F.col("seen")).alias("pending"), "mean_lag_ms", "max_lag_ms"
    )


def lag_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per probe run: write site, writes, seen, pending, orphan keys, lag range."""
    writes, sightings = read_writes(spark, data_dir), read_sightings(spark, data_dir)
    lags = L.write_lags(writes, sightings)
    per_run = lags.groupBy("run_id").agg(
        F.min("site_id").alias("site_id"),
        F.count(F.lit(1)).alias("writes"),
        F.count("lag_ms").alias("seen"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.avg("lag_ms").alias("mean_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    orphans = L.orphan_keys(writes, sightings).groupBy("run_id").agg(F.count(F.lit(1)).alias("orphans"))
    out = per_run.join(orphans, "run_id", "left").withColumn("orphans", F.coalesce("orphans", F.lit(0).cast("long")))
    return out.select(
        "run_id", "site_id", "writes", "seen", (F.col("writes") - F.col("seen")).alias("pending"), "orphans",
        "min_lag_ms", "mean_lag_ms", "max_lag_ms",
    )


def lag_slowest_writes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` slowest-replicating seen writes of each run."""
    lags = _seen_lags(spark, data_dir)
    top = top_k_per_group(lags, ["run_id"], [F.col("lag_ms").desc(), F.col("id").asc()], k)
    return top.select("run_id", F.col("rank").cast("int"), "id", "lag_ms")


def lag_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of lag against id per run, to see whether replication falls
    behind as a run goes on."""
    lags = _seen_lags(spark, data_dir)
    fit = lags.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(F.col("id").cast("double")).alias("__var"),
        F.regr_slope(F.col("lag_ms").cast("double"), F.col("id").cast("double")).alias("slope"),
        F.regr_intercept(F.col("lag_ms").cast("double"), F.col("id").cast("double")).alias("intercept"),
    )
    return fit.where((F.col("n") >= 2) & (F.col("__var") > 0)).select("run_id", "n", "slope", "intercept")


def replication_lag_probe(spark: SparkSession, data_dir: str, n: int = 4, seed: int = 42) -> DataFrame:
    """The probe's own report: ``n`` seeded sample ids per run and their lag (null when never
    seen)."""
    writes, sightings = read_writes(spark, data_dir), read_sightings(spark, data_dir)
    sample = L.sample_keys(writes, ["run_id"], "id", n, seed)
    w = L.distinct_writes(writes).join(sample, KEYS, "left_semi").select(*KEYS, "write_ns")
    first = L.first_seen(sightings.join(sample, KEYS, "left_semi"))
    return w.join(first, KEYS, "left").select(*KEYS, "write_ns", elapsed_ms("first_seen_ns", "write_ns").alias("lag_ms"))


PROBE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("write_ns", T.LongType()),
        T.StructField("site_id", T.LongType()),
    ]
)


def probe_table(path: str) -> KeyedTable:
    """The keyed probe table: key ``(run_id, id)``."""
    return KeyedTable(path, PROBE_TABLE_SCHEMA, ("run_id", "id"), ())


def load_probe_log(spark: SparkSession, writes: DataFrame, table: KeyedTable, reject_path: str) -> DataFrame:
    """Create the probe table if absent and upsert the write log into it.  Rows with a null
    key go to ``reject_path``.  A key loaded again takes its row from the later load; within one log
    the greatest write time wins."""
    ensure_table(spark, table)
    upsert(writes, table, "probe_writes", reject_path=reject_path)
    return read_table(spark, table)


def probe_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the write log into a new keyed probe table and return the table."""
    root = new_work_dir(spark, "probe_log_load")
    return load_probe_log(spark, read_writes(spark, data_dir), probe_table(f"{root}/probe/writes"), f"{root}/rejects")


def lag_percentiles_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank lag percentiles per probe run and read site of the first sighting,
    to compare runs with each other."""
    lags = _seen_lags(spark, data_dir, with_site=True).select("run_id", "read_site_id", "lag_ms")
    stats = nearest_rank_percentiles(lags, ["run_id", "read_site_id"], "lag_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, summary=True)
    return stats.select("run_id", "read_site_id", F.col("n").alias("writes"), "p50_ms", "p95_ms", "p99_ms", F.col("max").alias("max_lag_ms"))


def probe_reader_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per read site and reader: distinct sightings and keys, polls of keys never written,
    sightings stamped before their write (clock skew) and the time span covered, to spot a
    reader that polls the wrong ids or runs on a skewed clock."""
    s = L.distinct_sightings(read_sightings(spark, data_dir))
    w = L.distinct_writes(read_writes(spark, data_dir)).select(*KEYS, "write_ns")
    joined = s.join(w, KEYS, "left")
    return joined.groupBy("site_id", "reader_no").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("run_id", "id").alias("keys"),
        F.count(F.when(F.col("write_ns").isNull(), F.lit(1))).alias("orphan_sightings"),
        F.count(F.when(F.col("seen_ns") < F.col("write_ns"), F.lit(1))).alias("early_sightings"),
        F.min("seen_ns").alias("first_seen_ns"),
        F.max("seen_ns").alias("last_seen_ns"),
    )


def replication_incidents(
    spark: SparkSession, data_dir: str, slow_ns: int = 1_000_000_000, gap_ns: int = 10_000_000_000, bucket_ns: int = 60 * NANOS_PER_MINUTE
) -> DataFrame:
    """Slow and missing replications of each write site grouped into incidents, for post-mortems.

    A write is slow if its first sighting comes over ``slow_ns`` after it or never.  Slow writes of a site
    at most ``gap_ns`` apart are one incident, with its span, size, worst lag and all writes in the span."""
    writes = L.write_lags(read_writes(spark, data_dir), read_sightings(spark, data_dir))
    slow = F.col("first_seen_ns").isNull() | (F.col("first_seen_ns") - F.col("write_ns") > slow_ns)
    found = incidents(
        writes, "site_id", "write_ns", slow, gap_ns,
        {"never_seen": F.col("first_seen_ns").isNull().cast("long"), "runs": F.array("run_id"), "worst": F.struct("lag_ms")}, bucket_ns,
    )
    return found.select(
        "site_id", F.col("first_at").alias("start_ns"), F.col("last_at").alias("end_ns"), F.col("events").alias("slow_writes"), "never_seen",
        F.size("runs").cast("long").alias("runs"), F.col("rows").alias("writes"), F.col("worst.lag_ms").alias("worst_lag_ms"),
    )


def replication_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute by minute, how many writes the loss of their write site would have destroyed at worst.

    A write is exposed until its first sighting elsewhere or, if nobody saw it, until its run's last event."""
    writes, sightings = read_writes(spark, data_dir), read_sightings(spark, data_dir)
    events = writes.select("run_id", F.col("write_ns").alias("at_ns")).union(sightings.select("run_id", "seen_ns"))
    run_ends = events.groupBy("run_id").agg(F.max("at_ns").alias("run_end_ns"))
    exposed = L.write_lags(writes, sightings).join(run_ends, "run_id")
    exposed = exposed.select("site_id", "write_ns", F.coalesce("first_seen_ns", "run_end_ns").alias("safe_ns"))
    span = ("site_id", "write_ns", "safe_ns", NANOS_PER_MINUTE)
    return peak_open(exposed, *span).join(longest_open(exposed, *span), ["site_id", "span"], "left").select(
        "site_id", F.timestamp_seconds(F.col("span") * 60).alias("minute_start"), F.col("peak").alias("exposed_writes"),
        F.expr("longest div 1000000").alias("longest_wait_ms"),
    )
