"""Align the tokens that two tokenizers make of the same texts.

Both token sequences of a text cover the same bytes.  An as-of join finds for the start of each token
the other side's token that covers it; both directions together give every overlapping pair.  Where
tokens of both sides end at the same byte, the text falls into groups that translate into each other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyedflow.llm import words
from keyedflow.llm.tables import read_table, written

#: Characters of whole texts aligned together.
_TOGETHER = 1 << 20
#: Most rows of the table of link counts that are copied to every executor.
BROADCAST_ROWS = 4_000_000
#: Parts of texts, of at most so many characters, whose tokens a task remembers.
_REMEMBERED, _SHORT = 200_000, 40
_INNER_BLANK = re.compile(r"(?<=\S) (?=\S)")


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for those from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Tokens:
    """Tokens of some texts, laid end to end: ids, their texts, and where each starts and ends in the bytes of all."""

    ids: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _laid_out(ids: list[list[int]], codes: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> Tokens:
    """Tokens of a sequence of parts, given the ids for each distinct part, and the text of each part."""
    count = np.array([len(x) for x in ids], np.int64)
    flat = np.fromiter((i for x in ids for i in x), np.int64, count.sum())
    first, length = (np.cumsum(count) - count)[codes], count[codes]
    at = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
    found = flat[at]
    ends = np.cumsum(sizes[found])
    return Tokens(found, np.repeat(text, length), ends - sizes[found], ends)


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a sentencepiece one (B) that puts a blank before each text."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = _byte_alphabet()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(alphabet.get(c, 0) for c in name) for name in names]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        # No token of A goes on past a word; if none of B does either, texts may be cut before a blank.
        self.may_cut = not any(re.search("[^▁]▁", name) for name in names)
        self.known: dict[str, tuple[list[int], list[int], bool]] = {}
        self.signed = [f"{i}{sign}" for sign in ",|;" for i in range(max(len(self.a_bytes), len(self.b_bytes)))]

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Tokens of both sides; none for a text that they do not spell.

        Texts are cut before single blanks, which no token crosses, and each distinct part is encoded once.
        """
        parts = [(_INNER_BLANK.split(t) if self.may_cut else [t]) if t else [] for t in texts]
        text = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        codes, distinct = pd.factorize(np.array([p for part in parts for p in part], object))
        in_a, in_b, spelled = zip(*self._encoded(distinct.tolist()), strict=True) if len(distinct) else ((), (), ())
        spelled = np.array(spelled, bool)
        changed = np.unique(text[~spelled[codes]])
        if len(changed):
            kept = ~np.isin(text, changed)
            codes, text = codes[kept], text[kept]
        return _laid_out(in_a, codes, text, self.a_sizes), _laid_out(in_b, codes, text, self.b_sizes)

    def _encoded(self, parts: list[str]) -> list[tuple[list[int], list[int], bool]]:
        """For each part its ids on both sides, and whether both spell it."""
        new = [p for p in parts if p not in self.known]
        in_a = [e.ids for e in self.a.encode_batch_fast([" " + p for p in new], add_special_tokens=False)]
        in_b = self.b.encode(new, num_threads=1) if new else []
        found = {p: (a, b, self._spells(p, a, b)) for p, a, b in zip(new, in_a, in_b, strict=True)}
        out = [found.get(p) or self.known[p] for p in parts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        self.known.update((p, ids) for p, ids in found.items() if len(p) <= _SHORT)
        return out

    def _spells(self, part: str, in_a: list[int], in_b: list[int]) -> bool:
        spelled = (" " + part).encode()
        return b"".join([self.a_bytes[i] for i in in_a]) == spelled == b"".join([self.b_bytes[i] for i in in_b])


def _overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens that share a byte."""
    left = pd.DataFrame({"text": a.text, "start": a.starts, "a": np.arange(len(a.ids))})
    right = pd.DataFrame({"text": b.text, "start": b.starts, "b": np.arange(len(b.ids))})
    covered = pd.merge_asof(left, right, on="start", by="text")
    inner = pd.merge_asof(right, left, on="start", by="text")
    inner = inner[a.starts[inner["a"]] < inner["start"]]  # pairs that start together are in the other half
    return np.concatenate([covered["a"], inner["a"]]), np.concatenate([covered["b"], inner["b"]])


def _spelled_groups(pair: TokenizerPair, a: Tokens, b: Tokens, both: np.ndarray) -> list[str]:
    """The id of each token with the sign that follows it, group by group, A before B."""
    place = np.concatenate([2 * np.searchsorted(both, a.ends), 2 * np.searchsorted(both, b.ends) + 1])
    order = np.argsort(place, kind="stable")
    place = place[order]
    sign = np.where(np.diff(place, append=-1) == 0, 0, 1 + place % 2)
    at = np.concatenate([a.ids, b.ids])[order] + sign * (len(pair.signed) // 3)
    return [pair.signed[i] for i in at.tolist()]


def align(pair: TokenizerPair, texts: list[str]) -> dict[str, pa.Array]:
    """Columns ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` for each text."""
    n = len(texts)
    a, b = pair.encode(texts)
    n_a, n_b = (np.bincount(side.text, minlength=n) for side in (a, b))
    both = np.intersect1d(a.ends, b.ends, assume_unique=True)
    n_groups = np.bincount(a.text[np.searchsorted(a.ends, both)], minlength=n)
    spelled = _spelled_groups(pair, a, b, both)
    cuts = np.append(0, np.cumsum(n_a + n_b)).tolist()
    groups = ["".join(spelled[i:j])[:-1] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]

    one, other = _overlaps(a, b)
    size = len(pair.b_bytes)
    span = len(pair.a_bytes) * size
    found, times = np.unique(a.text[one] * span + a.ids[one] * size + b.ids[other], return_counts=True)
    link = pa.StructArray.from_arrays(
        [pa.array(found % span // size, pa.int32()), pa.array(found % size, pa.int32()), pa.array(times, pa.int32())], ["a", "b", "times"]
    )
    at = pa.array(np.searchsorted(found, np.arange(n + 1) * span), pa.int32())
    return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups), "groups": pa.array(groups), "links": pa.ListArray.from_arrays(at, link)}


@lru_cache(maxsize=1)
def _pair(byte_level: bytes, pieces: bytes) -> TokenizerPair:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return TokenizerPair(byte_level, pieces)


def _together(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Whole texts in runs of about ``_TOGETHER`` characters, with the place of each run."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= _TOGETHER or i + 1 == len(texts):
            yield start, run
            start, size, run = i + 1, 0, []


def aligned_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs`` how the tokens of a byte-level tokenizer (A) and a sentencepiece one (B) correspond.

    ``n_a`` and ``n_b`` count tokens.  ``groups`` (``n_groups`` of them) lists ids of tokens that cover
    the same bytes, like ``a1,a2|b1;a3|b2,b3``.  ``links`` has each pair of ids that overlap in the text
    and how many times.  Both tokenizers see the text with a blank before it, and strings of special
    tokens as plain text.  Null and empty texts, and those that a tokenizer changes, have no tokens.
    The model files are read once where the job starts.
    """
    models = []
    for path in (byte_level_path, pieces_path):
        with open(path, "rb") as file:
            models.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(models))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*shared.value)
        for batch in batches:
            for start, texts in _together(words.text_column(batch)):
                ids = words.text_column(batch, "id").slice(start, len(texts))
                yield pa.record_batch({"id": ids, **align(pair, texts)})

    slim = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    schema = f"id {slim.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string"
    return slim.mapInArrow(run, f"{schema}, links array<struct<a: int, b: int, times: int>>").withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, documents, best``: in how many rows of ``aligned`` two ids are linked, and the most for any partner of ``a``."""
    counts = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count("*").alias("documents"))
    counts = written(counts, "link_counts")
    return counts.join(counts.groupBy("a").agg(F.max("documents").alias("best")), "a")


def with_usual_links(aligned: DataFrame) -> DataFrame:
    """Rows of ``aligned`` (with a unique column ``row``) with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    ``n_best`` counts the links to a usual partner: one that no other partner of the A token is linked
    with in more documents.  ``count_sum`` adds up the documents of all links.
    """
    counts = written(link_counts(aligned), "usual_links")
    if counts.count() <= BROADCAST_ROWS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode("links").alias("l")).select("row", "l.*").join(counts, ["a", "b"])
    sums = links.groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("documents") == F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    return aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document, and how usual its links are.

    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` are read from ``tokenizer_dir``, by default the
    folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = aligned_tokens(read_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())
    found = with_usual_links(written(aligned, "aligned_tokens"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
