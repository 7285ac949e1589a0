"""Remove passages that already occurred earlier in the corpus, wherever they stand.

A window is a number of consecutive words.  Each window is represented by the smallest hash among its
shorter word n-grams, so equal windows have equal representatives and neighbouring windows mostly
share one.  A count-min sketch of the representatives, summed over all partitions, overestimates how
often a window occurs.  A second pass emits only windows that may be repeated and groups these
exactly; every occurrence after the first is cut.  Windows seen again within one task's block are
settled there, so a passage in every document costs one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm import sketch, words
from keyedflow.llm.tables import read_table

#: Stands for a null document id, after all others.
_LAST = 2**63 - 1


def _representatives(found: words.Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the n-grams that represent some window."""
    hashes = words.grams(found.hashes, gram)
    at = words.winnow(hashes, found.left() >= window, window - gram + 1)
    return at, hashes[at]


def _sketch_rows(window: int, gram: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(words.text_column(batch)):
                slots = sketch.slot_of(_representatives(words.split_words(block), window, gram)[1], size)
                slots, count = np.unique(slots, return_counts=True)
                yield pa.record_batch({"slot": pa.array(slots, pa.int32()), "n": pa.array(count, pa.int32())})

    return run


def _window_rows(window: int, gram: int, size: int, repeated):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = repeated.value
        for batch in batches:
            ids = words.text_column(batch, "id").fill_null(_LAST).to_numpy(zero_copy_only=False)
            for block in words.blocks(words.text_column(batch)):
                found = words.split_words(block)
                at, hashes = _representatives(found, window, gram)
                at = at[sketch.is_set(table, sketch.slot_of(hashes, size))]
                near = np.zeros(len(found.starts) + 1, np.int32)  # windows that hold a repeated representative
                np.add.at(near, np.maximum(at - (window - gram), 0), 1)
                np.add.at(near, at + 1, -1)
                starts = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (found.left() >= window))
                text = np.searchsorted(found.last, starts, "right")
                doc, place = ids[block.first + text], starts - found.first[text]
                whole = words.grams(found.hashes, window)[starts]
                order = np.lexsort((place, doc, whole))
                doc, place, whole = doc[order], place[order], whole[order]
                first = np.flatnonzero(np.append(True, whole[1:] != whole[:-1])) if len(order) else order
                lead = np.repeat(first, np.diff(np.append(first, len(order))))
                later = (doc != doc[lead]) | (place != place[lead])
                kept = np.zeros(len(order), bool)
                kept[first] = True
                cut_doc, cut_from, cut_to = _joined(doc[later], place[later])
                span = np.concatenate([place[kept] << 32, (cut_from << 32) | cut_to])  # an end of 0: not settled yet
                yield pa.record_batch(
                    {
                        "doc": pa.array(np.concatenate([doc[kept], cut_doc]), pa.int64()),
                        "span": pa.array(span, pa.int64()),
                        "window": pa.array(np.concatenate([whole[kept].view(np.int64), words.mix(cut_doc.view(np.uint64) ^ words.mix(cut_from.view(np.uint64))).view(np.int64)])),
                    }
                )

    return run


def _joined(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive window starts of a document, ends exclusive."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    first = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(place) > 1))) if len(doc) else order
    last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
    return doc[first], place[first], place[last] + 1


def _cut_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, cuts in zip(words.text_column(batch), words.text_column(batch, "cuts"), strict=True):
                found = text.as_py().encode().split() if text.is_valid else []
                total.append(len(found))
                gone = 0
                if cuts.is_valid:
                    inside = np.zeros(len(found) + 1, np.int32)
                    flat = cuts.values.flatten()
                    starts, ends = (np.minimum(x.to_numpy(), len(found)) for x in flat)
                    np.add.at(inside, starts, 1)
                    np.add.at(inside, np.minimum(ends + window - 1, len(found)), -1)
                    stay = np.cumsum(inside[:-1]) == 0
                    gone = len(found) - int(stay.sum())
                    found = compress(found, stay.tolist())
                removed.append(gone)
                kept.append(b" ".join(found))
            yield pa.record_batch(
                {
                    "id": words.text_column(batch, "id"),
                    "n_words": pa.array(total, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "kept": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )

    return run


def remove_repeats(docs: DataFrame, window: int = 20, gram: int = 10, most_counters: int = 1 << 28, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: id, ``n_words``, ``n_removed`` and the text ``kept``, words joined by blanks.

    A word goes if it lies in a window of ``window`` words that also starts earlier: in a document
    with a smaller (integer) id, or further up in the same one.  Windows are judged on the texts as
    given.  Null texts are kept as empty ones; a null id counts as the last.  Rows that share an id
    are copies of one document: none is earlier than the other.  ``most_counters`` (a power of two)
    bounds the sketch; beyond it more windows are grouped than need be, and none is missed.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    size = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = sketch.counters_for(size // 32, most_counters)
    counted = slim.select("text").mapInArrow(_sketch_rows(window, gram, counters), "slot int, n int")
    repeated = sketch.share_repeated(counted, counters)

    rows = slim.mapInArrow(_window_rows(window, gram, counters, repeated), "doc long, span long, window long")
    start, end = F.shiftright("span", 32).cast("int"), F.col("span").bitwiseAND(F.lit(2**32 - 1)).cast("int")
    place = F.rank().over(Window.partitionBy("window").orderBy("doc", "span"))
    later = rows.withColumn("place", place).where((end > 0) | (F.col("place") > 1))
    cut = F.struct(start.alias("start"), F.when(end > 0, end).otherwise(start + 1).alias("end"))
    cuts = later.groupBy("doc").agg(F.collect_list(cut).alias("cuts"))
    joined = slim.join(cuts, F.coalesce("id", F.lit(_LAST)) == F.col("doc"), "left").select("id", "text", "cuts")
    return joined.mapInArrow(_cut_rows(window), "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word count, the words cut as repeated passages, and a digest of what is left."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
