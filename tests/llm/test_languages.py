"""Language detection on made-up languages and against a plain count of n-grams."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from keyedflow.llm import languages, words

SCHEMA = "doc_id long, text string, lang string, lang_pred string, score string"
SYLLABLES = {"aa": ["ba", "do", "mi", "re", "fa"], "bb": ["ba", "str", "ung", "ße", "do"], "cc": ["то", "на", "ми", "ре"]}


def text_in(lang: str, rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, text_in(lang, rng, rng.randint(8, 80)), lang, "x", "y") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 !? \n 3", "bb"), (903, rows[0][1].upper(), None), (None, rows[1][1], None), (904, "ba " * 100_000, "aa")]
    return spark.createDataFrame(rows + [(*r, "x", "y") for r in odd] + [rows[0]], SCHEMA).repartition(3)


def test_languages_of_unseen_texts(docs):
    profiles = languages.learn_profiles(docs.where("doc_id % 2 = 0"))
    assert profiles.languages == ["aa", "bb", "cc"]
    rows = languages.detect_languages(docs, profiles).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    told = docs.where("doc_id < 300").collect()
    assert sum(found[r.doc_id].lang_pred == r.lang for r in told) >= 0.99 * len(told)
    assert [found[i][1:] for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert found[903].lang_pred == found[0].lang_pred and found[None].lang_pred == found[1].lang_pred


def test_nothing_learned_or_asked(docs):
    none = languages.learn_profiles(docs.where("lang IS NULL"))
    rows = languages.detect_languages(docs, none).collect()
    assert len(rows) == docs.count() and {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    assert languages.detect_languages(docs.limit(0), languages.learn_profiles(docs)).count() == 0


def test_rare_languages_are_learned_last(docs):
    assert len(languages.learn_profiles(docs, most_languages=2).languages) == 2


def test_ranks_match_a_plain_count():
    texts = [" ab aab ", " ", " é ", " ba ba ab b "]
    block = next(words.blocks(pa.array(texts)))
    counts = languages.GramCounts.of(block)
    text, gram, rank = counts.ranked(5)
    for i, t in enumerate(texts):
        grams = Counter(
            t[k : k + n] for n in (1, 2, 3) for k in range(len(t) - n + 1) if t[k : k + n].strip() and (n < 3 or t[k + 1] != " ")
        )
        key = {g: sum(ord(c) << 21 * (2 - k) for k, c in enumerate(g)) for g in grams}
        order = sorted(grams, key=lambda g: (-grams[g], key[g]))
        middle = {g: sum(k for k, o in enumerate(order) if grams[o] == grams[g]) / sum(grams[o] == grams[g] for o in order) for g in order}
        assert [(int(g), float(r)) for g, r in zip(gram[text == i], rank[text == i], strict=True)] == [(key[g], middle[g]) for g in order[:5]]
