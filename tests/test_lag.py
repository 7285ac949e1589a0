"""Write and sighting logs: lag, pending writes, first sightings and samples."""

import hashlib

from keyedflow.operators import lag as L

# Made-up write and sighting logs for the test (one clock-skewed sighting, one orphan).
WRITES = [(1, 1, 100_000_000, 1), (1, 2, 200_000_000, 1), (1, 3, 300_000_000, 1), (1, 4, 400_000_000, 2),
          (1, 5, 500_000_000, 2), (1, 5, 500_000_000, 2)]
SIGHTINGS = [(1, 1, 190_000_000, 3, 1), (1, 1, 172_000_000, 4, 2), (1, 2, 201_999_999, 3, 1), (1, 3, 300_000_001, 3, 1),
             (1, 4, 398_000_001, 4, 1), (1, 0, 600_000_000, 3, 1), (1, 1, 172_000_000, 4, 2)]


def _logs(spark):
    w = spark.createDataFrame(WRITES, "run_id long, id long, write_ns long, site_id long")
    s = spark.createDataFrame(SIGHTINGS, "run_id long, id long, seen_ns long, site_id long, reader_no int")
    return w, s


def test_lag_cases(spark):
    w, s = _logs(spark)
    got = {r.id: r.lag_ms for r in L.replication_lag(w, s).collect()}
    assert got == {1: 72, 2: 1, 3: 0, 4: -1}
    assert [r.id for r in L.pending_writes(w, s).collect()] == [5]
    assert [(r.id, r.sightings) for r in L.orphan_keys(w, s).collect()] == [(0, 1)]
    firsts = {r.id: (r.first_seen_ns, r.read_site_id) for r in L.first_seen_with_site(s).collect()}
    assert firsts[1] == (172_000_000, 4)


def test_write_lags_cover_every_write_once(spark):
    w, s = _logs(spark)
    lags = L.write_lags(w, s).collect()
    assert sorted(r.id for r in lags) == [1, 2, 3, 4, 5]
    assert {r.id for r in lags if r.lag_ms is None} == {5}


def test_sample_keys_is_seeded_md5_order(spark):
    rows = [(r, i, i * 10, 1) for r in (1, 2) for i in range(1, 40)]
    w = spark.createDataFrame(rows, "run_id long, id long, write_ns long, site_id long")
    got = sorted((r.run_id, r.id) for r in L.sample_keys(w, ["run_id"], "id", 4, 42).collect())
    want = []
    for run in (1, 2):
        ids = sorted(range(1, 40), key=lambda i: (hashlib.md5(f"42:{run}:{i}".encode()).hexdigest(), i))[:4]
        want += [(run, i) for i in ids]
    assert got == sorted(want)
