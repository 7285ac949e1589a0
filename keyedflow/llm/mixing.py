"""Mix document sources to target weights by repeating and thinning whole documents.

Word totals per source give each source a repetition rate.  A document is taken ``floor(rate)``
times, and once more with a probability equal to the rate's fraction.  Each document is drawn by itself,
from a hash of its id and text, so a rerun takes the same ones.  Each source uses the one of several seeds whose
draws come closest to its target, so the words taken stay near it even where few documents are long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.tables import read_table, written

WORD = r"[^\x20\x09-\x0D]+"
_STEPS = 1 << 30


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Per source of ``sizes (source, size)``: ``source_size`` and ``target``.

    Sources in code-point order, null last, take the weights in turn, repeating.  Targets share the
    total of all sizes by weight, but stop at ``most`` times the source's size; what a source
    cannot take is shared again by weight among the others.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (order % len(weights) + 1).cast("int"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = written(totals.withColumn("weight", weight), "source_totals")
    total = totals.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, F.lit(False)
    while True:
        rest = totals.agg(
            F.sum(F.when(full, F.col("source_size") * most).otherwise(0.0)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weights")
        ).first()
        if not rest.weights:
            break
        share = (total - rest.given) / rest.weights
        if share <= level:
            break
        level = share
        full = F.col("source_size") * most <= F.col("weight") * level
    return totals.select("source", "source_size", F.least(F.col("source_size") * most, F.col("weight") * level).alias("target"))


def _measured(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with its ``_source``, ``_size`` in words, and ``_draw``, a hash by which each row is drawn."""
    text = F.col("text").cast("string")
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    return docs.withColumns({"_source": F.col("source").cast("string"), "_size": size, "_draw": F.xxhash64(id_col, text)})


def _copies(seed: Column) -> Column:
    """How often a row is taken at its ``_rate``."""
    extra = F.pmod(F.xxhash64("_draw", seed), F.lit(_STEPS)) < (F.col("_rate") - F.floor("_rate")) * _STEPS
    return (F.floor("_rate") + extra.cast("int")).cast("long")


def source_rates(measured: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seeds: int = 64) -> DataFrame:
    """Per source: ``_of``, ``source_size``, ``target``, ``_rate``, and ``_seed`` for drawing its documents."""
    sizes = measured.select(F.col("_source").alias("source"), F.col("_size").alias("size"), "_draw")
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "_of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = written(targets.withColumn("_rate", rate), "source_targets")
    drawn = sizes.join(targets, sizes["source"].eqNullSafe(targets["_of"]))
    tries = [F.struct(F.abs(F.sum(F.col("size") * _copies(F.lit(i))) - F.first("target")).alias("off"), F.lit(i).alias("seed")) for i in range(seeds)]
    best = drawn.groupBy("_of").agg(F.array_min(F.array(*tries))["seed"].alias("_seed")).withColumnRenamed("_of", "_for")
    return targets.join(best, targets["_of"].eqNullSafe(best["_for"])).drop("_for")


def copies_per_document(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: id, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``.

    Null and empty texts have size 0 and weigh nothing; a source without words gets no copies.
    """
    measured = _measured(docs.select(id_col, "text", "source"), id_col).select(F.col(id_col).alias("_id"), "_source", "_size", "_draw")
    measured = written(measured, "document_sizes")
    rates = written(source_rates(measured, weights, most), "source_rates")
    drawn = measured.join(rates, measured["_source"].eqNullSafe(rates["_of"]))
    names = {"_id": id_col, "_source": "source", "_size": "size", "source_size": "source_size", "target": "target"}
    return drawn.select(*[F.col(c).alias(name) for c, name in names.items()], _copies(F.col("_seed")).alias("copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mixed corpus takes, next to its source's target."""
    copies = copies_per_document(read_table(spark, data_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, with a last column ``copy`` counting from 1.

    Null and empty texts have no words; they are drawn at their source's rate like all others.  A source without words
    gives nothing.  Rows may share an id or have none.  If ``docs`` has a column ``copy``, the new one is ``_copy``.
    """
    numbered = [f"_{i}" for i in range(len(docs.columns))]  # no column may be taken for a result
    of = dict(zip(docs.columns, numbered, strict=True))
    rows = docs.toDF(*numbered).withColumns({"text": F.col(of["text"]), "source": F.col(of["source"])})
    rows = _measured(rows, of["doc_id"])
    rates = written(source_rates(written(rows.select("_source", "_size", "_draw"), "document_sizes")), "source_rates")
    taken = rows.join(rates, rows["_source"].eqNullSafe(rates["_of"])).withColumn("_copies", _copies(F.col("_seed"))).where("_copies > 0")
    number = "_copy" if "copy" in docs.columns else "copy"
    return taken.select(*numbered, F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).toDF(*docs.columns, number)
