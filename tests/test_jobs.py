"""Every job with a SQL statement of its result, run on the test tables and compared with
DuckDB; approximate jobs are checked against exact answers within their stated bounds."""

import glob
import math
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from keyedflow.plans import contacts, probes, readings, streams, topic
from tests.canon import rows_equal

SQL_DIR = Path(contacts.__file__).parent / "sql"
MODULES = (contacts, probes, readings, streams, topic)
JOBS = {p.stem: next(getattr(m, p.stem) for m in MODULES if hasattr(m, p.stem)) for p in sorted(SQL_DIR.glob("*.sql"))}


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, _duck(d)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, folder, name):
    data_dir, con = folder
    df = JOBS[name](spark, data_dir)
    rows = df.collect()
    other = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [c[0] for c in con.description]
    ok, msg = rows_equal(rows, df.columns, other.fetchall(), cols)
    assert ok, msg


def test_approx_distinct_emails(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = contacts.approx_distinct_emails(spark, d).first().emails_estimate
    exact = contacts.email_values(contacts.contact_fields(contacts.read_contact_docs(spark, d))).where("email <> ''").select("email").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_approx_distinct_persons_daily(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = {r.day: r.persons_estimate for r in topic.approx_distinct_persons_daily(spark, d).collect()}
    recs = topic.accepted_persons(topic.read_messages(spark, d), keep=["partition", "offset", "timestamp"])
    exact = {r.day: r.n for r in recs.groupBy(F.to_date("timestamp").alias("day")).agg(F.countDistinct("firstname").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, got, q):
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_lag_quantiles_approx(spark, data_root):
    d = f"{data_root}/sf0.01"
    from keyedflow.operators import lag as L

    lags = L.write_lags(probes.read_writes(spark, d), probes.read_sightings(spark, d), with_site=True).where("lag_ms IS NOT NULL").collect()
    for r in probes.lag_quantiles_approx(spark, d).collect():
        vals = [x.lag_ms for x in lags if x.read_site_id == r.read_site_id]
        assert r.writes == len(vals)
        for col, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert _rank_ok(vals, r[col], q), (r, col)


def test_reading_value_quantiles_approx(spark, data_root):
    d = f"{data_root}/sf0.01"
    table = readings.readings_table(readings.read_reading_files(spark, d)).where("value1 IS NOT NULL").collect()
    for r in readings.reading_value_quantiles_approx(spark, d).collect():
        vals = [x.value1 for x in table if x.entry_date == r.entry_date]
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, r[col], q), (r, col)


def test_identity_clusters_match_union_find(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.doc_key: (r.cluster_id, r.cluster_size) for r in contacts.contact_identity_clusters(spark, d).collect()}
    fields = contacts.contact_fields(contacts.read_contact_docs(spark, d))
    values = contacts.contact_values(fields).collect()
    parent = {r.doc_key: r.doc_key for r in fields.select("doc_key").collect()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in values:
        k = (r.kind, r.value)
        if k in first:
            a, b = find(first[k]), find(r.doc_key)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[k] = r.doc_key
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(ms), len(ms)) for ms in groups.values() for n in ms}
    assert got == want


def test_change_feed_replays_the_table(spark, data_root):
    d = f"{data_root}/sf0.01"
    feed = streams.person_table_change_feed(spark, d)
    last = feed.groupBy("firstname").agg(F.max(F.struct("batch_id", "timestamp", "partition", "offset", "lastname", "birthdate")).alias("m"))
    replayed = sorted((r.firstname, r.m.lastname, r.m.birthdate) for r in last.collect())
    table = sorted(tuple(r) for r in streams.person_topic_ingest(spark, d).collect())
    assert replayed == table


@pytest.mark.parametrize("name", ["person_parse_quality_hourly", "reading_late_arrivals", "approx_distinct_persons_daily", "lag_by_minute", "person_topic_publish"])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, name):
    d = f"{data_root}/sf0.01"
    job = next(getattr(m, name) for m in MODULES if hasattr(m, name))
    utc = sorted(map(repr, job(spark, d).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(map(repr, job(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_a_second_rollback_changes_nothing(spark, data_root):
    """The table after a rollback is that of the other files, so nothing is left to take back."""
    files = readings.read_reading_files(spark, f"{data_root}/sf0.001")
    withdrawn = F.to_date("modified_at").between("2026-02-09", "2026-02-15")
    columns = [*readings.READING_COLUMNS, *readings.FILE_ORDER]

    def table(some):
        lines = readings.keyed_lines(readings.parse_readings(some.select("file_path", "modified_at", "body")))
        return readings.latest_by_key(lines.select(*columns), list(readings.KEY_COLUMNS), list(readings.FILE_ORDER))

    before = table(files)
    changes = readings.roll_back(before, files, withdrawn)
    after = before.where(~withdrawn).unionByName(changes.where("action = 'restored'").select(*before.columns))
    assert {r.action for r in changes.collect()} == {"removed", "restored"}
    assert sorted(after.select(*columns).collect(), key=str) == sorted(table(files.where(~withdrawn)).select(*columns).collect(), key=str)
    assert readings.roll_back(after, files, withdrawn).count() == 0
