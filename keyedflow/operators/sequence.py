"""Ordered neighbours inside groups, without sending a whole group to one task.

Reports such as offset gaps, late records and version histories need, for each row, the row
before (or after) it in some order within a group: a topic partition, a probe run, a person.
``Window.partitionBy(group)`` would do it, but a group may hold a large share of all rows, and a
window puts each group in one task.  These operators split the ordering into buckets (a
monotone function of the order key, such as ``offset div 65536``):

1. inside each ``(group, bucket)`` a window finds the neighbour, except for the first (last)
   row of the bucket;
2. a per-bucket summary (its last or first row, or its maximum) is reduced by aggregation,
   and a window over the much smaller bucket rows of a group finds the neighbouring bucket;
3. the bucket rows are joined back to fill the first (last) row of each bucket.

Each task then holds one bucket of one group, and the work spreads however skewed the groups
are.  ``bucket`` must never decrease as the order increases within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.functions.timeutil import floor_div

_B = "__bucket"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def neighbour(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    direction: str = "prev",
    prefix: str | None = None,
) -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``carry``: its value on the previous
    (``direction="prev"``) or next (``"next"``) row of the same group in ``order``.

    Also adds ``<prefix>exists``, false on the first (last) row of a group.  ``order`` must
    identify a row within its group.
    """
    group, order, carry = list(group), list(order), list(carry)
    prefix = prefix or f"{direction}_"
    back = direction == "prev"
    staged = df.withColumn(_B, bucket.cast("long"))
    ordering = [F.col(c).asc() if back else F.col(c).desc() for c in order]
    w_in = Window.partitionBy(*group, _B).orderBy(*ordering)
    in_bucket = staged.withColumns(
        {"__edge": F.row_number().over(w_in) == 1}
        | {f"__in_{c}": F.lag(c).over(w_in) for c in carry}
    )
    pick = F.max if back else F.min
    packed = order + [c for c in carry if c not in order]
    summary = staged.groupBy(*group, _B).agg(pick(F.struct(*_cols(packed))).alias("__end"))
    w_b = Window.partitionBy(*group).orderBy(F.col(_B).asc() if back else F.col(_B).desc())
    summary = summary.select(*group, _B, F.lag("__end").over(w_b).alias("__other")).where(F.col("__other").isNotNull())
    joined = in_bucket.join(summary, on=group + [_B], how="left")
    out = {}
    for c in carry:
        out[f"{prefix}{c}"] = F.when(F.col("__edge"), F.col(f"__other.{c}")).otherwise(F.col(f"__in_{c}"))
    out[f"{prefix}exists"] = ~F.col("__edge") | F.col("__other").isNotNull()
    return joined.withColumns(out).drop(_B, "__edge", "__other", *[f"__in_{c}" for c in carry])


def running_max_before(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` over the rows of the same group strictly before
    this one in ``order`` (null for the first row)."""
    group, order = list(group), list(order)
    staged = df.withColumn(_B, bucket.cast("long"))
    w_in = Window.partitionBy(*group, _B).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    in_bucket = staged.withColumn("__in", F.max(value).over(w_in))
    summary = staged.groupBy(*group, _B).agg(F.max(value).alias("__bmax"))
    w_b = Window.partitionBy(*group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*group, _B, F.max("__bmax").over(w_b).alias("__before")).where(F.col("__before").isNotNull())
    joined = in_bucket.join(summary, on=group + [_B], how="left")
    return joined.withColumn(name, F.greatest("__in", "__before")).drop(_B, "__in", "__before")


def value_runs_missing(
    present: DataFrame,
    group: Sequence[str],
    value: str,
    bucket_width: int,
    start_at: int | None = None,
) -> DataFrame:
    """Maximal runs of integers missing from the distinct ``value`` of each group.

    Runs lie strictly between present values; with ``start_at`` also from ``start_at`` up to
    the smallest present value.  Returns ``group..., gap_start, gap_end, missing``.
    """
    group = list(group)
    vals = present.select(*group, value).distinct()
    if start_at is not None:
        vals = vals.where(F.col(value) >= F.lit(start_at))
    with_prev = neighbour(vals, group, [value], floor_div(value, bucket_width), [value], "prev", "p_")
    prev = F.col(f"p_{value}")
    if start_at is None:
        gap_start = prev + 1
        has_gap = F.col("p_exists") & (F.col(value) - prev > 1)
    else:
        gap_start = F.when(F.col("p_exists"), prev + 1).otherwise(F.lit(start_at))
        has_gap = F.col(value) > gap_start
    out = with_prev.where(has_gap).select(
        *group,
        gap_start.cast("long").alias("gap_start"),
        (F.col(value) - 1).cast("long").alias("gap_end"),
    )
    return out.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)
