"""How many things are open at once, and for how long the oldest has been, per group and span of time.

Each thing is open from a start to an end.  Spans never see single things that began before them: they
take over one count from the spans before, and the oldest open thing from a short list of candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_open(opened: DataFrame, group: str, start: str, end: str, length: int) -> DataFrame:
    """``group, span, peak`` for every span of ``length`` in which a thing of the group starts.

    ``span`` is its number, counted from 0; ``peak`` is how many things were open at one same moment of it.  A thing is open from its start
    up to just before its end, and never if it ends no later than it starts."""
    lasting = opened.where(F.col(end) > F.col(start))
    marks = opened.select(group, F.expr(f"`{start}` div {length} * {length}").alias("_at"), F.lit(0).alias("_change"))
    marks = marks.unionByName(lasting.select(group, F.col(start).alias("_at"), F.lit(1).alias("_change")))
    marks = marks.unionByName(lasting.select(group, F.col(end).alias("_at"), F.lit(-1).alias("_change")))
    moments = marks.groupBy(group, "_at").agg(F.sum("_change").alias("_change")).withColumn("span", F.expr(f"_at div {length}"))
    level = F.sum("_change").over(Window.partitionBy(group, "span").orderBy("_at"))
    spans = moments.withColumn("_level", level).groupBy(group, "span").agg(F.max("_level").alias("_peak"), F.sum("_change").alias("_change"))
    earlier = F.sum("_change").over(Window.partitionBy(group).orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select(group, "span", (F.col("_peak") + F.coalesce(earlier, F.lit(0))).alias("peak"))
    return spans.join(opened.select(group, F.expr(f"`{start}` div {length}").alias("span")).distinct(), [group, "span"])


def longest_open(opened: DataFrame, group: str, start: str, end: str, length: int) -> DataFrame:
    """``group, span, longest``: the longest time that any thing open in a span had been open by its own end or
    the end of the span, for every span in which one was open."""
    lasting = opened.where(F.col(end) > F.col(start))
    ended = lasting.where(F.col(end) % length != 0).groupBy(group, F.expr(f"`{end}` div {length}").alias("span"))
    ended = ended.agg(F.max(F.col(end) - F.col(start)).alias("longest"))
    # The ends of spans that a thing outlasts are numbered _from to _to.  Only things that outlast all older ones are ever the oldest.
    reach = lasting.select(group, start, F.expr(f"`{start}` div {length} + 1").alias("_from"), F.expr(f"`{end}` div {length}").alias("_to"))
    reach = reach.where("_to >= _from").groupBy(group, "_from", "_to").agg(F.min(start).alias("_start"))
    older = Window.partitionBy(group).orderBy("_start", F.desc("_to")).rowsBetween(Window.unboundedPreceding, -1)
    oldest = reach.withColumn("_from", F.greatest("_from", F.max("_to").over(older) + 1)).where("_to >= _from")
    standing = oldest.select(group, "_start", F.explode(F.sequence("_from", "_to")).alias("_edge"))
    standing = standing.select(group, (F.col("_edge") - 1).alias("span"), (F.col("_edge") * length - F.col("_start")).alias("longest"))
    return ended.unionByName(standing).groupBy(group, "span").agg(F.max("longest").alias("longest"))
