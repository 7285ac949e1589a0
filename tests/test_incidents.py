"""Incidents against a plain loop over each group's rows in order."""

import random

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.incidents import incidents


def looped(rows, gap):
    out = []
    for group in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == group), key=lambda r: r[1])
        runs = []
        for r in mine:
            if r[2]:
                if not runs or r[1] - runs[-1][-1][1] > gap:
                    runs.append([])
                runs[-1].append(r)
        for run in runs:
            start, end = run[0][1], run[-1][1]
            held = sum(start <= r[1] <= end for r in mine)
            out.append((group, start, end, len(run), held, sum(r[3] for r in run), sorted({r[3] for r in run}), max(r[3] for r in run)))
    return sorted(out, key=str)


@pytest.mark.parametrize("bucket", [11, 40, 10_000])
def test_incidents_match_a_loop(spark, bucket):
    rng = random.Random(7)
    rows = [(rng.choice([1, 2, None]), rng.randrange(3000), rng.random() < 0.2, rng.randrange(5)) for _ in range(900)]
    rows += [(9, t, True, 1) for t in range(95, 130, 10)]  # one incident over several buckets
    rows += [(8, 50, False, 1), (7, 12, None, 2)]
    df = spark.createDataFrame(rows, "g long, t long, bad boolean, v long")
    found = incidents(df, "g", "t", F.col("bad"), 10, {"total": F.col("v"), "kinds": F.array("v"), "top": F.struct("v")}, bucket)
    got = sorted(((r.g, r.first_at, r.last_at, r.events, r.rows, r.total, sorted(r.kinds), r.top.v) for r in found.collect()), key=str)
    assert got == looped(rows, 10)


def test_buckets_must_be_longer_than_the_gap(spark):
    with pytest.raises(ValueError):
        incidents(spark.createDataFrame([], "g long, t long"), "g", "t", F.lit(True), 10, {}, 10)
