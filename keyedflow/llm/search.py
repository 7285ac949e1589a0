"""Rank documents for many queries by lexical relevance, exactly.

Each task indexes its own documents block by block: for every query term the documents that hold it,
those with the greatest impact first.  These lists are read in step (no random access): each document
has a lower bound from what was read and an upper one from what may still come.  Reading goes on
until no other document can enter a query's result and every score in it is final.  The best of all
tasks are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm import words
from keyedflow.llm.tables import read_table

#: Texts in a block.
_TEXTS = 1 << 12
#: Entries read from each list at first; every further step reads twice as many.
_FIRST_READ = 64
#: Stands for a missing document id, which comes after all others.
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Terms:
    """Terms of a block's texts that are in a vocabulary: text, index in the vocabulary and count."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: words.Block, vocabulary: np.ndarray) -> Terms:
        """``lengths`` counts all terms of each text, also those not in the vocabulary (ascending hashes)."""
        found = words.split_words(block, words.ALPHANUMERIC, lower=True)
        size = max(1, len(vocabulary))
        at = np.minimum(np.searchsorted(vocabulary, found.hashes), size - 1)
        known = vocabulary[at] == found.hashes if len(vocabulary) else np.zeros(len(at), bool)
        pairs, count = np.unique(found.text_of()[known] * size + at[known], return_counts=True)
        return cls(pairs // size, pairs % size, count, found.last - found.first)


@dataclass
class Queries:
    """Ids of queries and, for each, its terms (indexes in the vocabulary) and their repeats."""

    ids: pa.Array
    vocabulary: np.ndarray
    terms: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Queries:
        hashes: list[np.ndarray] = []
        for block in words.blocks(texts):
            found = words.split_words(block, words.ALPHANUMERIC, lower=True)
            hashes += [found.hashes[a:b] for a, b in zip(found.first, found.last, strict=True)]
        vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        return cls(ids, vocabulary, [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes])


@dataclass
class Statistics:
    """Documents with a term, terms in all of them, and documents with each term of a vocabulary."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """A term's weight: the rarer the greater."""
        top = 2 * self.documents + 2
        return np.array([math.floor(1000 * math.log(top / (2 * int(df) + 1))) for df in self.holding], np.int64)

    def impacts(self, found: Terms) -> np.ndarray:
        """What each term adds to its text's score for a weight of 1; less in long texts."""
        length = 75 + 25 * found.lengths * self.documents // max(1, self.terms)
        return 1_000_000_000 * found.count // (1000 * found.count + 12 * length[found.text])


def read_best(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents with a score of ``least`` or more that may be among the ``most`` best, and their scores.

    Each list holds documents and what it adds to their scores, in descending order.  Ties with the
    last of the best are all returned.
    """
    low, read = np.zeros(documents, np.int64), np.zeros((len(lists), documents), bool)
    at, size = 0, _FIRST_READ
    while True:
        to_come = np.zeros(len(lists), np.int64)
        for i, (docs, gains) in enumerate(lists):
            now = docs[at : at + size]
            low[now] += gains[at : at + size]
            read[i, now] = True
            if at + size < len(docs):
                to_come[i] = gains[at + size]
        if documents > most:
            least = max(least, int(np.partition(low, documents - most)[documents - most]))
        high = low + to_come.sum() - to_come @ read
        open_ones = high >= least
        if (high[open_ones] == low[open_ones]).all():
            best = np.flatnonzero(low >= least)
            return best, low[best]
        at, size = at + size, 2 * size


class _Best:
    """The best documents so far for each query: scores and ids, best first."""

    def __init__(self, queries: Queries, statistics: Statistics, most: int):
        self.queries, self.statistics, self.most = queries, statistics, most
        self.weights = statistics.weights()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]

    def add(self, block: words.Block, ids: np.ndarray) -> None:
        found = Terms.of(block, self.queries.vocabulary)
        impact = self.statistics.impacts(found)
        order = np.lexsort((-impact, found.term))
        text, impact = found.text[order], impact[order]
        cuts = np.searchsorted(found.term[order], np.arange(len(self.queries.vocabulary) + 1))
        for i, (terms, repeats) in enumerate(self.queries.terms):
            lists = [(text[cuts[t] : cuts[t + 1]], impact[cuts[t] : cuts[t + 1]] * self.weights[t] * n) for t, n in zip(terms, repeats, strict=True)]
            scores, names = self.found[i]
            least = int(scores[-1]) if len(scores) == self.most else 1
            best, new = read_best([x for x in lists if len(x[0])], len(ids), self.most, least)
            scores, names = np.concatenate([scores, new]), np.concatenate([names, ids[best]])
            order = np.lexsort((names, -scores))[: self.most]
            self.found[i] = scores[order], names[order]


def _collection(docs: DataFrame, queries: Queries) -> Statistics:
    """Statistics over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)
    size = len(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for block in words.blocks(words.text_column(batch), most=_TEXTS):
                found = Terms.of(block, shared.value)
                totals[:size] += np.bincount(found.term, minlength=size)[:size]
                totals[size:] += (found.lengths > 0).sum(), found.lengths.sum()
        yield pa.record_batch({"at": np.arange(size + 2), "n": totals})

    totals = np.zeros(size + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        totals[row["at"]] = row.n
    return Statistics(int(totals[size]), int(totals[size + 1]), totals[:size])


def _search(docs: DataFrame, queries: Queries, query_type: str, most: int) -> DataFrame:
    """``query, id, score``: from each task the ``most`` best documents for every query."""
    shared = docs.sparkSession.sparkContext.broadcast((queries, _collection(docs, queries)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(*shared.value, most)
        for batch in batches:
            ids = words.text_column(batch, "id").fill_null(_NO_ID).to_numpy()
            for block in words.blocks(words.text_column(batch), most=_TEXTS):
                best.add(block, ids[block.first : block.first + len(block.text_starts)])
        count = [len(scores) for scores, _ in best.found]
        if sum(count):
            scores, names = (np.concatenate(column) for column in zip(*best.found, strict=True))
            names = pa.array(names, mask=names == _NO_ID)
            yield pa.record_batch({"query": best.queries.ids.take(pa.array(np.repeat(np.arange(len(count)), count))), "id": names, "score": scores})

    return docs.mapInArrow(run, f"query {query_type}, id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, most: int = 20, query_col: str = "item_id", id_col: str = "doc_id", together: int = 4000) -> DataFrame:
    """For each row of ``queries`` (id and ``text``) its ``most`` best documents: query id, ``rank``, id, ``score``.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z equal to a-z.
    Rare terms weigh more, repeats within a document count less and less, and long documents need more
    of them.  Documents that share no telling term with a query are left out; equal scores rank by id, rows without
    an id last.  Null and empty texts have no terms.  Queries that share an id, or have none, are one query of
    all their distinct texts.
    Terms are compared by 64-bit hashes with the few that the queries hold.  At most about ``together``
    queries are sent to the tasks at once; more are asked in several passes.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    texts = F.array_join(F.collect_set(F.col("text").cast("string")), " ")
    asked = queries.groupBy(F.col(query_col).alias("id")).agg(texts.alias("text"))
    passes = -(-asked.count() // together) or 1
    query_type = asked.schema["id"].dataType.simpleString()
    found = []
    for i in range(passes):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toArrow().combine_chunks()
        ids, texts = (part[name].combine_chunks() for name in ("id", "text"))
        found.append(_search(slim, Queries.of(ids, texts), query_type, most))
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last()))
    ranked = everything.withColumn("rank", order).where(F.col("rank") <= most)
    return ranked.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
