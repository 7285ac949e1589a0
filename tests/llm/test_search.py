"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from keyedflow.llm import search
from tests.llm.test_corpus import made_up_texts

SCHEMA = "doc_id long, text string, score string, rank string, query string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def every_score(docs, queries, most):
    """``(query, rank, doc, score)`` of each query's best documents, by scoring all of them."""
    held = [(i, terms(t)) for i, t in docs]
    count, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = []
    for query, text in queries:
        scores = []
        for i, found in held:
            length = 75 + 25 * sum(found.values()) * count // max(1, total)
            score = 0
            for term, repeats in terms(text).items():
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holding[term] + 1)))
                if term in found:
                    score += repeats * weight * (10**9 * found[term] // (1000 * found[term] + 12 * length))
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        out += [(query, rank, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


def found(docs, queries, **how):
    return sorted((tuple(r) for r in search.ranked_documents(docs, queries, **how).collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts(3, 250)
    texts += ["common rare " * 3] * 60 + ["common " * 5000 + "rare"]  # ties far beyond the rank limit, one long text
    return [(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(None, texts[9], "x", "y", "z"), (7, texts[7], "x", "y", "z")]


def test_ranks_match_scoring_everything(spark, rows):
    texts = [r[1] for r in rows]
    items = [(1, texts[20]), (2, "Common, RARE! rare"), (3, None), (4, ""), (5, "nowhere.to.be.found"), (6, texts[30] + " " + texts[31]), (None, texts[12])]
    queries = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for most in (3, 20):
        want = every_score([r[:2] for r in rows], items, most)
        assert found(docs, queries, most=most) == want
        assert found(docs, queries, most=most, together=2) == want


def test_rows_of_one_query_are_asked_together(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    parts = spark.createDataFrame([("a", "common"), ("a", "rare"), ("a", "rare"), ("a", None)], "item_id string, text string")
    assert found(docs, parts) == every_score([r[:2] for r in rows], [("a", "common rare")], 20)


def test_empty_tables(spark, rows):
    docs, queries = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1, "common")], "item_id long, text string")
    assert found(docs.limit(0), queries) == []
    assert found(docs, queries.limit(0)) == []
    assert search.ranked_documents(docs, queries).columns == ["item_id", "rank", "doc_id", "score"]


def test_reading_stops_when_the_best_are_final():
    rng = np.random.default_rng(5)
    lists = []
    for size in (4000, 900, 30):
        docs = rng.choice(4096, size, replace=False)
        lists.append((docs, np.sort(rng.integers(1, 50, size))[::-1]))
    scores = np.zeros(4096, np.int64)
    for docs, gains in lists:
        scores[docs] += gains
    best, sums = search.read_best(lists, 4096, 10, 1)
    least = np.sort(scores)[-10]
    assert sorted(best) == list(np.flatnonzero(scores >= least)) and (sums == scores[best]).all()
