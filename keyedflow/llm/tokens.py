"""Count the tokens of whole texts with a sentencepiece model, huge documents in pieces.

A long text is encoded in overlapping chunks with offsets.  Two neighbouring chunks are spliced
where both put a token boundary between two characters that no piece of the vocabulary holds side
by side: no merge can cross such a place, so the tokens on either side do not depend on the text
beyond it and the sum equals that of the whole text.  An overlap without such a place is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import words
from keyedflow.llm.tables import read_table


class TokenCounter:
    """Exact token counts of a BPE sentencepiece model, in memory bounded by the chunk size."""

    def __init__(self, model: bytes, chunk: int = 32_768, overlap: int = 512):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        self.joined: set[tuple[str, str]] = set()
        for i in range(self.encoder.get_piece_size()):
            if not (self.encoder.is_byte(i) or self.encoder.is_control(i) or self.encoder.is_unknown(i)):
                piece = self.encoder.id_to_piece(i)
                self.joined.update(zip(piece, piece[1:], strict=False))
        # Chunks are only exact if the model changes no character but the blank.
        probe = "a  b ﬁ Å"
        self.plain = "".join(self.encoder.encode(probe, return_type=str)).replace("▁", " ").strip() == probe

    def _boundaries(self, text: str, start: int, end: int) -> np.ndarray:
        """Positions in ``text`` at which the tokens of ``text[start:end]`` begin."""
        spans = self.encoder.encode(text[start:end], return_type="offset_mapping")["offsets"]
        return np.fromiter((a for a, _ in spans), np.int64, len(spans)) + start

    def _stable(self, text: str, at: int) -> bool:
        before, after = text[at - 1].replace(" ", "▁"), text[at].replace(" ", "▁")
        return (before, after) not in self.joined

    def count(self, text: str) -> int:
        """Tokens of the whole text, without added special tokens."""
        if len(text) <= self.chunk or not self.plain:
            return len(self.encoder.encode(text, return_type="numpy"))
        total, cut, start = 0, 0, 0
        end = self.chunk
        tokens = self._boundaries(text, start, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                next_start = max(start, end - overlap)
                next_end = min(len(text), next_start + max(self.chunk, 2 * overlap))
                following = self._boundaries(text, next_start, next_end)
                common = np.intersect1d(tokens[tokens > max(cut, next_start)], following)
                splice = next((int(p) for p in common[::-1] if self._stable(text, int(p))), None)
                if splice is not None or next_start == start:
                    break
                overlap *= 2
            if splice is None:  # nowhere in this chunk: take it and the next as one
                end = min(len(text), end + self.chunk)
                tokens = self._boundaries(text, start, end)
                continue
            total += int(((tokens >= cut) & (tokens < splice)).sum())
            cut, start, end, tokens = splice, next_start, next_end, following
        return total + int((tokens >= cut).sum())


@lru_cache(maxsize=2)
def _counter(model: bytes, chunk: int, overlap: int) -> TokenCounter:
    return TokenCounter(model, chunk, overlap)


def token_counts(docs: DataFrame, model_path: str, chunk: int = 32_768, overlap: int = 512, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: id, ``n_bytes`` (UTF-8) and ``n_tokens``; null and empty texts have 0 of both.

    ``model_path`` is read once where the job starts and handed to the executors.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value, chunk, overlap)
        for batch in batches:
            texts = words.text_column(batch)
            counts = [counter.count(t.as_py()) if t.is_valid else 0 for t in texts]
            yield pa.record_batch({"id": words.text_column(batch, "id"), "n_bytes": words.text_column(batch, "n_bytes"), "n_tokens": pa.array(counts, pa.int64())})

    slim = docs.select(
        F.col(id_col).alias("id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
    )
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Token and byte counts of every document, and whether it exceeds a context of ``limit`` tokens.

    The model defaults to ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
