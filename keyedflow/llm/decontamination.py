"""Find documents that hold passages of benchmark items, by winnowed fingerprints.

A passage counts when ``window`` consecutive words of an item occur in a document; an item with
fewer words counts when all of them occur in a row.  Both sides keep only the smallest hash of
each run of overlapping word n-grams, which any two equal windows share, so no window is missed.
Document fingerprints are matched against the benchmark's in a bit table of fixed size, each match
is extended to the windows around it, and these are joined to the items' windows by their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import sketch, words
from keyedflow.llm.tables import read_table, written


def _window_texts(block: words.Block, found: words.Words, starts: np.ndarray, sizes: np.ndarray) -> list[str]:
    """The words of each window in lower case, joined by blanks."""
    out = []
    for at, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        spans = zip(found.starts[at : at + size].tolist(), found.ends[at : at + size].tolist(), strict=True)
        out.append(b" ".join(block.data[a:b].tobytes().lower() for a, b in spans).decode())
    return out


def _fingerprints(found: words.Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the winnowed n-grams: one at least in every ``window`` words."""
    hashes = words.grams(found.hashes, gram)
    at = words.winnow(hashes, found.left() >= window, window - gram + 1)
    return at, hashes[at]


def _whole_gram(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` words in a row, apart from those of other sizes."""
    return words.mix(words.grams(hashes, size) + np.uint64(size))


def _item_rows(window: int, gram: int, slots: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = words.text_column(batch, "item_id")
            for block in words.blocks(words.text_column(batch)):
                found = words.split_words(block, words.ALPHANUMERIC, lower=True)
                count, left = found.last - found.first, found.left()
                full = np.flatnonzero(left >= window)
                short = np.flatnonzero((count > 0) & (count < window))
                starts = np.concatenate([full, found.first[short]])
                sizes = np.concatenate([np.full(len(full), window), count[short]])
                marks = [sketch.slot_of(_fingerprints(found, window, gram)[1], slots)]
                marks += [sketch.slot_of(_whole_gram(found.hashes, n)[found.first[[i]]], slots) for i, n in zip(short, count[short], strict=True)]
                marks = np.unique(np.concatenate(marks))
                rows = len(starts)
                owner = np.searchsorted(found.last, starts, "right") if rows else starts
                yield pa.record_batch(
                    {
                        "item_id": pa.concat_arrays([ids.take(pa.array(block.first + owner)), pa.nulls(len(marks), ids.type)]),
                        "size": pa.array(np.concatenate([sizes, np.zeros(len(marks), np.int64)]), pa.int32()),
                        "window": pa.array(_window_texts(block, found, starts, sizes) + [None] * len(marks), pa.string()),
                        "slot": pa.array(np.concatenate([np.full(rows, -1), marks]), pa.int64()),
                    }
                )

    return run


def _document_rows(window: int, gram: int, slots: int, table, short_sizes: list[int]):
    def windows(found: words.Words) -> np.ndarray:
        """Start and size of every window around a fingerprint that the benchmark may hold."""
        bits, left = table.value, found.left()
        at, hashes = _fingerprints(found, window, gram)
        at = at[sketch.is_set(bits, sketch.slot_of(hashes, slots))]
        around = np.unique(at[:, None] - np.arange(window - gram + 1))
        around = around[around >= 0]
        parts = [np.stack([around[left[around] >= window], np.full((left[around] >= window).sum(), window)], 1)]
        for size in short_sizes:
            hashes = _whole_gram(found.hashes, size)
            hit = np.flatnonzero(sketch.is_set(bits, sketch.slot_of(hashes, slots)) & (left[: len(hashes)] >= size))
            parts.append(np.stack([hit, np.full(len(hit), size)], 1))
        out = np.concatenate(parts)
        return out[np.argsort(out[:, 0], kind="stable")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = words.text_column(batch, "id")
            for block in words.blocks(words.text_column(batch)):
                found = words.split_words(block, words.ALPHANUMERIC, lower=True)
                near = windows(found)
                cuts = np.append(np.searchsorted(near[:, 0], found.first), len(near))
                owner = np.searchsorted(cuts, np.arange(len(near)), "right") - 1
                rows = pa.StructArray.from_arrays(
                    [
                        pa.array(near[:, 0] - found.first[owner], pa.int32()),
                        pa.array(near[:, 1], pa.int32()),
                        pa.array(_window_texts(block, found, near[:, 0], near[:, 1]), pa.string()),
                    ],
                    ["start", "size", "window"],
                )
                yield pa.record_batch(
                    {
                        "id": ids.slice(block.first, len(found.first)),
                        "n_words": pa.array(found.last - found.first, pa.int64()),
                        "near": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rows),
                    }
                )

    return run


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5, table_bits: int = 1 << 26, id_col: str = "doc_id"
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside any occurrence of a
    benchmark window) and ``items`` (sorted ids, as text, of the items with such windows).

    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z equal a-z.  Null and
    empty texts have no words and no hits, and items without words are never found.  An item id
    that is null or occurs on several rows counts once or, if null, marks words without being
    listed.  ``table_bits`` (a power of two) bounds what every task receives; a benchmark too
    large for it costs more rows in the join, never a hit.
    """
    spark = docs.sparkSession
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = written(
        texts.mapInArrow(_item_rows(window, gram, table_bits), "item_id string, size int, window string, slot long"), "benchmark_windows"
    )
    table = sketch.share_bits(items.where("slot >= 0").select("slot"), table_bits)
    short_sizes = [r.size for r in items.where(F.col("size").between(1, window - 1)).select("size").distinct().collect()]
    owners = items.where("slot < 0").groupBy("window").agg(F.collect_set("item_id").alias("items"))

    found = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    id_type = found.schema["id"].dataType.simpleString()
    found = found.mapInArrow(
        _document_rows(window, gram, table_bits, table, sorted(short_sizes)),
        f"id {id_type}, n_words long, near array<struct<start: int, size: int, window: string>>",
    )
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "benchmark_hits")
    hits = (
        found.where(F.size("near") > 0)
        .select("row", F.inline("near"))
        .join(owners, "window")
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "size")).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select("row", _covered(F.col("hits")).alias("n_hit"), "items")
    )
    none = F.array().cast("array<string>")
    return found.join(hits, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def _covered(hits: Column) -> Column:
    """How many word positions the ranges cover."""
    return F.size(F.array_distinct(F.flatten(F.transform(hits, lambda x: F.sequence(x["start"], x["start"] + x["size"] - 1)))))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how much of it repeats benchmark passages of ten words, and of which items."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows without benchmark passages, unchanged; they may share an id or have none."""
    numbered = [f"_{i}" for i in range(len(docs.columns))]  # no column may be taken for the key
    of = dict(zip(docs.columns, numbered, strict=True))
    keyed = docs.toDF(*numbered).withColumn("_row", F.struct(F.col(of["doc_id"]).alias("id"), F.xxhash64(*numbered).alias("row")))
    texts = keyed.select("_row", F.col(of["text"]).alias("text"))
    hits = benchmark_hits(texts, read_table(spark, data_dir, "benchmark"), id_col="_row").where("n_hit > 0").select("_row").distinct()
    return keyed.join(hits, "_row", "left_anti").select(*numbered).toDF(*docs.columns)
