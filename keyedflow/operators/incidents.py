"""Group events that follow each other closely into incidents, however many one group has.

A plain session window needs all rows of a group in order in one task.  Here rows are cut into time
buckets first.  Runs of close events are found within each bucket, and only the first and last run of
a bucket can go on in a neighbouring one.  These few runs are then joined across the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def incidents(rows: DataFrame, group: str, at: str, is_event: Column, gap: int, sums: dict[str, Column], bucket: int) -> DataFrame:
    """One row per incident: a run of events of one ``group`` of which each comes at most ``gap`` after the one before.

    ``rows`` holds events and other rows, with a whole-number time ``at``.  Returns ``group``, ``first_at``
    and ``last_at``, ``events``, ``rows`` (all rows of the group in that span, both ends included) and what
    ``sums`` computes for each event: numbers are added up, arrays joined without repeats, and structs give the greatest.
    ``bucket`` is the length of a time bucket and must exceed ``gap``.
    """
    if bucket <= gap:
        raise ValueError("a bucket must be longer than the gap between events")
    inner = Window.partitionBy(group, "_bucket").orderBy(at)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_bucket", F.expr(f"`{at}` div {bucket}")).withColumn("_event", F.coalesce(is_event, F.lit(False)))
    placed = placed.withColumn("_to", F.count("*").over(inner.rangeBetween(Window.unboundedPreceding, 0)))
    placed = placed.withColumn("_from", F.col("_to") - F.count("*").over(inner.rangeBetween(0, 0)))
    previous = F.last(F.when(F.col("_event"), F.col(at)), ignorenulls=True).over(before)
    starts = F.col("_event") & (previous.isNull() | (F.col(at) - previous > gap))
    placed = placed.withColumn("_starts", starts.cast("int"))
    placed = placed.withColumn("_run", F.sum("_starts").over(inner.rowsBetween(Window.unboundedPreceding, 0)))

    totals = placed.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(F.col(group).alias("_g"), F.col("_bucket").alias("_b"), F.coalesce(earlier, F.lit(0)).alias("_earlier"))

    kinds = dict(rows.select(*[c.alias(name) for name, c in sums.items()]).dtypes)

    def merged(name: str, column: Column) -> Column:
        if kinds[name].startswith("array"):
            return F.array_distinct(F.flatten(F.collect_list(column)))
        return (F.max if kinds[name].startswith("struct") else F.sum)(column)

    runs = placed.where("_event").groupBy(group, "_bucket", "_run").agg(
        F.min(at).alias("first_at"), F.max(at).alias("last_at"), F.count("*").alias("events"),
        F.min("_from").alias("_from"), F.max("_to").alias("_to"), *[merged(name, c).alias(name) for name, c in sums.items()],
    )
    same = runs[group].eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b"))
    runs = runs.join(totals, same).withColumn("_from", F.col("_from") + F.col("_earlier")).withColumn("_to", F.col("_to") + F.col("_earlier"))
    runs = runs.withColumn("_last", F.max("_run").over(Window.partitionBy(group, "_bucket")))

    columns = [F.col(group), "first_at", "last_at", "events", (F.col("_to") - F.col("_from")).alias("rows"), *sums]
    whole = runs.where("_run > 1 AND _run < _last").select(*columns)
    in_order = Window.partitionBy(group).orderBy("first_at")
    apart = F.coalesce(F.col("first_at") - F.lag("last_at").over(in_order) > gap, F.lit(True)).cast("int")
    edges = runs.where("_run = 1 OR _run = _last").withColumn("_apart", apart)
    edges = edges.withColumn("_incident", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy(group, "_incident").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("events").alias("events"),
        F.min("_from").alias("_from"), F.max("_to").alias("_to"), *[merged(name, F.col(name)).alias(name) for name in sums],
    )
    return whole.unionByName(joined.select(*columns))
