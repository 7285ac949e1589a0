"""Connected components and distribution summaries."""

import math
import random
from keyedflow.operators.stats import nearest_rank_percentiles, power_of_two_bucket


def test_nearest_rank_percentiles(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.randint(-5, 300)) for g in ("a", "b") for _ in range(rnd.randint(50, 400))] + [("c", 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    qs = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    got = {r.g: (r.p50, r.p95, r.p99) for r in nearest_rank_percentiles(df, ["g"], "v", qs).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for h, v in rows if h == g)
        assert got[g] == tuple(vals[math.ceil(q * len(vals)) - 1] for q in qs.values())


def test_power_of_two_bucket(spark):
    vals = [-7, -1, 0, 1, 2, 3, 4, 7, 8, 1023, 1024, 2**40 + 5]
    df = spark.createDataFrame([(v,) for v in vals], "lag_ms long")
    got = [r.b for r in df.select(power_of_two_bucket("lag_ms").alias("b")).collect()]
    assert got == [-1 if v < 0 else 0 if v == 0 else 1 << (v.bit_length() - 1) for v in vals]
