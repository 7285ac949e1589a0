"""Tell the language of a text by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams, learned from labelled documents.  A text ranks
its own n-grams in the same way and is compared with every profile by how far out of place they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm import words
from keyedflow.llm.tables import in_fold, read_table

#: What a text without any letter is written in.
UNDETERMINED = "und"
#: N-grams in a profile; one that is missing there is out of place by as much.
PROFILE_LENGTH = 400
_LONGEST = 3
_CODE_POINTS = 0x110000
#: Texts in a block, so that a text's place and an n-gram fit into one number.
_TEXTS = 1 << 11


def _spelled(text: Column) -> Column:
    """Lower-case words of letters and their marks, with one blank before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{M}]+", " ")


@dataclass
class GramCounts:
    """N-grams of one to three characters within words: text, n-gram and how often it occurs there.

    Sorted by text and n-gram.  An n-gram is its code points, 21 bits each.
    """

    text: np.ndarray
    gram: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, block: words.Block, one_text: bool = False) -> GramCounts:
        """Counts for the spelled texts of a block, or for all of them together."""
        points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        ends = np.cumsum((block.data & 0xC0) != 0x80)[block.text_ends - 1]
        there = np.zeros(_CODE_POINTS, bool)
        there[points] = True
        letters = np.flatnonzero(there)
        base = len(letters) + 1
        code = np.cumsum(there)[points]  # from 1 on, in the order of code points
        owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        blank, keys = points == 32, []
        place = np.zeros(len(points), np.int64) if one_text else owner * base**_LONGEST
        for size in range(1, _LONGEST + 1):
            n = max(0, len(points) - size + 1)
            key, inside = place[:n].copy(), owner[:n] == owner[size - 1 :]
            for i in range(size):
                key += code[i : i + n] * base ** (_LONGEST - 1 - i)
                if size == 1 or 0 < i < size - 1:
                    inside &= ~blank[i : i + n]
            keys.append(key[inside])
        found, count = np.unique(np.concatenate(keys), return_counts=True)
        letters, gram = np.append(0, letters), np.zeros(len(found), np.int64)
        for i in range(_LONGEST):
            gram = gram << 21 | letters[found // base ** (_LONGEST - 1 - i) % base]
        return cls(found // base**_LONGEST, gram, count)

    def ranked(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, n-gram and rank from 0 of each text's most frequent n-grams; equal counts share their middle rank."""
        order = np.argsort(self.text * (int(self.count.max(initial=0)) + 1) - self.count, kind="stable")
        text, count = self.text[order], self.count[order]
        rank = np.arange(len(text)) - np.searchsorted(text, text)
        tied = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (count[1:] != count[:-1]))[: len(text)])
        size = np.diff(np.append(tied, len(text)))
        middle = np.repeat(rank[tied] + (size - 1) / 2, size)
        keep = rank < length
        return text[keep], self.gram[order][keep], middle[keep]


@dataclass
class Profiles:
    """Ranks of n-grams (ascending) in each language; those missing in one have the profile's length."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    def closest(self, counts: GramCounts, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Per text the index of the nearest profile, and how far it is ahead of the next (0 to 1)."""
        text, gram, rank = counts.ranked(self.length)
        at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        known = self.grams[at] == gram
        farthest = self.length * np.bincount(text, minlength=texts)
        away = np.empty((len(self.languages) + 1, texts))
        away[-1] = farthest
        for i in range(len(self.languages)):
            off = np.where(known, np.abs(self.ranks[at, i] - rank), self.length)
            away[i] = np.bincount(text, np.minimum(off, self.length), minlength=texts)
        best = away[:-1].argmin(0)
        first, second = np.partition(away, 1, axis=0)[:2]
        return best, np.where(second > 0, 1 - first / np.maximum(second, 1e-9), 0.0)


def learn_profiles(docs: DataFrame, per_language: int = 2000, length: int = PROFILE_LENGTH, most_languages: int = 500, id_col: str = "doc_id") -> Profiles:
    """Profiles of the values of ``lang`` in ``docs``; rows with a null text or language teach nothing.

    Each language is learned from about ``per_language`` whole documents, chosen by the hash of their
    id, or from all if it has fewer.  Only the ``most_languages`` most frequent languages are learned.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select(F.col(id_col).alias("id"), F.col("lang").cast("string").alias("lang"), "text")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    share = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(per_language << 20) / F.col("count")
    sample = known.join(F.broadcast(sizes), "lang").where(share).select("lang", _spelled(F.col("text").cast("string")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = words.text_column(batch, "lang").dictionary_encode()
            for i, language in enumerate(languages.dictionary):
                mine = words.text_column(batch).filter(pc.equal(languages.indices, i))
                for block in words.blocks(mine, most=_TEXTS):
                    found = GramCounts.of(block, one_text=True)
                    yield pa.record_batch({"lang": pa.array([language.as_py()] * len(found.gram), pa.string()), "gram": found.gram, "n": found.count})

    totals = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = totals.withColumn("rank", order).where(F.col("rank") <= length).collect()
    languages, grams = sorted({r.lang for r in rows}), np.array(sorted({r.gram for r in rows}), np.int64)
    ranks = np.full((len(grams), len(languages)), float(length))
    for r in rows:
        ranks[np.searchsorted(grams, r.gram), languages.index(r.lang)] = r.rank - 1
    return Profiles(languages, grams, ranks, length)


def detect_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: id, ``lang_pred`` and ``score``, how far the language is ahead of the next (0 to 1).

    The whole text counts.  Texts that are null or have no letter are ``und`` with score 0, and so are
    all if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(words.text_column(batch), most=_TEXTS):
                n = len(block.text_starts)
                best, ahead = shared.value.closest(GramCounts.of(block), n)
                named = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
                yield pa.record_batch({"id": words.text_column(batch, "id").slice(block.first, n), "lang_pred": named, "score": ahead})

    text = F.col("text").cast("string")
    written_in = F.when(text.rlike(r"\p{L}"), _spelled(text))
    slim = docs.select(F.col(id_col).alias("id"), written_in.alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    unknown = slim.where("text IS NULL") if profiles.languages else slim
    unknown = unknown.select("id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not profiles.languages:
        return unknown.withColumnRenamed("id", id_col)
    told = slim.where("text IS NOT NULL").mapInArrow(run, f"id {id_type}, lang_pred string, score double")
    return told.unionByName(unknown).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of all documents is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    found = detect_languages(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
