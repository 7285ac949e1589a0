"""Distribution summaries that stay exact or bounded at scale.

``nearest_rank_percentiles`` is exact: values are first counted per ``(group, value)`` with a
map-side combining aggregate, so a window only ever sorts the distinct values of a group (for
millisecond lags, a few thousand), never its rows.  The q-quantile is the value at 1-based rank
``ceil(q * n)``.

``approx_percentiles`` and ``approx_distinct`` use Spark's mergeable sketches (Greenwald-Khanna
summaries and HyperLogLog), which combine partial results from every task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, group: Sequence[str], value: str, count: str = "__c") -> DataFrame:
    """``group..., value, count``: how often each non-null value occurs per group."""
    return df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias(count))


def nearest_rank_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    summary: bool = False,
) -> DataFrame:
    """Per group the nearest-rank quantiles of non-null ``value``: ``group..., <name>`` for
    each entry of ``quantiles`` (a name to ``q`` map).  With ``summary`` the same pass adds
    ``n``, ``min``, ``max`` and ``mean``."""
    group = list(group)
    hist = value_histogram(df, group, value)
    w_run = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*group)
    cum = hist.withColumns({"__cum": F.sum("__c").over(w_run), "__n": F.sum("__c").over(w_all)})
    aggs = [F.min(F.when(F.col("__cum") >= F.ceil(F.lit(q) * F.col("__n")), F.col(value))).alias(name)
            for name, q in quantiles.items()]
    if summary:
        aggs += [
            F.max("__n").cast("long").alias("n"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            (F.sum(F.col(value) * F.col("__c")) / F.max("__n")).cast("double").alias("mean"),
        ]
    return cum.groupBy(*group).agg(*aggs)


def approx_percentiles(value: str, quantiles: Sequence[float], accuracy: int = 10_000) -> Column:
    """Array of approximate percentiles; the rank error is at most ``n / accuracy``."""
    return F.percentile_approx(value, list(quantiles), accuracy)


def approx_distinct(value: str, rsd: float = 0.01) -> Column:
    """HyperLogLog estimate of the number of distinct non-null values, with a relative standard deviation of at most ``rsd``.

    The sketch is one binary buffer, however fine it is."""
    buckets = math.ceil(2 * math.log2(1.04 / rsd))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, max(4, min(buckets, 21))))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1 in ``rank``.

    The row-number filter is planned as a per-partition top-``k`` before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def power_of_two_bucket(value: str) -> Column:
    """Lower edge of a power-of-two bucket: -1 for negatives, 0 for 0, otherwise the
    greatest power of two not above the value (exact, from the bit length)."""
    v = F.col(value)
    bits = F.length(F.bin(v))
    return (
        F.when(v < 0, F.lit(-1).cast("long"))
        .when(v == 0, F.lit(0).cast("long"))
        .otherwise(F.pow(F.lit(2.0), bits - 1).cast("long"))
    )
