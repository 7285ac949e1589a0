"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

import ctypes

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.tables import in_fold


def return_freed_memory() -> None:
    """Hand freed memory back to the system, where the C library can do so.

    Fitting frees many large arrays in the driver, and the C library would keep most of that memory for
    as long as the session lasts.
    """
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)
    if trim is not None:
        trim(0)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, held_out: tuple[int, int]) -> list[tuple[str, int]]:
    """Whole texts and labels of at most ``most`` labelled documents outside the held-out fold.

    The sample is the same for the same tables: the ids with the smallest hashes.  ``held_out`` is
    ``(folds, fold)``.  Rows with a null id, label or text are left out, repeated labels count once.
    """
    ids = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), *held_out))
        .groupBy("doc_id")
        .agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
        .select(F.col("doc_id").alias("_id"), "_label")
    )
    chosen = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), F.col("doc_id") == F.col("_id"))
    rows = chosen.select("_id", F.col("text").cast("string").alias("_text"), F.col("_label").cast("int")).limit(2 * most).collect()
    return [(r[1], r[2]) for r in sorted(rows, key=lambda r: (r[0], r[1]))]
