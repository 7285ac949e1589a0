"""Bucketed neighbour operators against plain per-group windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from keyedflow.operators.sequence import neighbour, running_max_before, value_runs_missing


def _data(spark, n=4000, seed=7):
    rnd = random.Random(seed)
    # One hot group holds most rows; values are sparse so small buckets are often empty.
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 30), i * 3 + rnd.randint(0, 2), rnd.randint(0, 10**6), rnd.choice([None, "a", "b"]))
            for i in range(n)]
    return spark.createDataFrame(rows, "g long, o long, v long, s string")


def test_neighbour_matches_window(spark):
    df = _data(spark)
    for direction, fn in (("prev", F.lag), ("next", F.lead)):
        got = neighbour(df, ["g"], ["o"], F.floor(F.col("o") / 50), ["v", "s"], direction, "n_")
        w = Window.partitionBy("g").orderBy("o")
        want = df.select("g", "o", fn("v").over(w).alias("n_v"), fn("s").over(w).alias("n_s"),
                         fn("o").over(w).isNotNull().alias("n_exists"))
        a = sorted(tuple(r) for r in got.select("g", "o", "n_v", "n_s", "n_exists").collect())
        b = sorted(tuple(r) for r in want.collect())
        assert a == b, direction


def test_running_max_matches_window(spark):
    df = _data(spark)
    got = running_max_before(df, ["g"], ["o"], F.floor(F.col("o") / 64), "v", "hi")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("g", "o", F.max("v").over(w).alias("hi"))
    assert sorted(tuple(r) for r in got.select("g", "o", "hi").collect()) == sorted(tuple(r) for r in want.collect())


def test_value_runs_missing_brute_force(spark):
    rnd = random.Random(3)
    present = {g: sorted(set(rnd.sample(range(1, 400), 120))) for g in range(4)}
    rows = [(g, v) for g, vs in present.items() for v in vs for _ in range(rnd.randint(1, 2))]
    df = spark.createDataFrame(rows, "g long, v long")
    got = sorted(tuple(r) for r in value_runs_missing(df, ["g"], "v", 16, start_at=1).select("g", "gap_start", "gap_end", "missing").collect())
    want = []
    for g, vs in present.items():
        have = set(vs)
        run = None
        for x in range(1, max(vs) + 1):
            if x not in have:
                run = [x, x] if run is None else [run[0], x]
            elif run is not None:
                want.append((g, run[0], run[1], run[1] - run[0] + 1))
                run = None
    assert got == sorted(want)
