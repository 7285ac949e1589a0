"""Corpus operators against brute force on small texts that the tests make up."""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from keyedflow.llm import count_tree, decontamination, licenses, mixing, near_duplicates, personal, quality, repeats, rules, tokens, toxicity, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Invented prose with exact copies, near copies, shared passages, odd and empty texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(300)]
    shared = rng.choices(vocabulary, k=45)
    out: list[str | None] = [None, "", " \t\n", "one", "Two Words", "a " * 40]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.25 and len(out) > 8:
            text = (rng.choice(out[6:]) or "").split(" ")
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
        else:
            text = rng.choices(vocabulary, k=rng.randint(3, 150))
            if kind > 0.7:
                text[5:5] = shared
        out.append(" ".join(text))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names clash with those of results, and one repeated row."""
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", None, "x", "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_words_match_a_regular_expression():
    texts = [*made_up_texts(2, 20), "x" * 2000 + " y", "é b c"]
    for block in words.blocks(pa.array(texts), 200):
        found = words.split_words(block)
        for i, (a, b) in enumerate(zip(found.first, found.last, strict=True), block.first):
            got = [block.data[s:e].tobytes().decode() for s, e in zip(found.starts[a:b], found.ends[a:b], strict=True)]
            assert got == WORDS.findall(texts[i] or "")


def test_benchmark_hits(spark, docs, empty):
    texts = texts_of(docs)
    long = next(t for t in texts.values() if len(t.split()) > 60).split()
    items = [(1, " ".join(long[3:30])), (2, "Two, words!"), (3, None), (4, ""), (None, " ".join(long[30:45])), (5, "nowhere to be found at all in any of these texts")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in items:
        found = split.findall((text or "").lower())
        size = min(10, len(found))
        for k in range(len(found) - size + 1 if found else 0):
            windows.setdefault(tuple(found[k : k + size]), set()).add(item)
    rows = decontamination.benchmark_hits(docs, benchmark, table_bits=1 << 16).collect()
    assert len(rows) == docs.count()
    for row in rows:
        found = split.findall(texts[row.doc_id].lower())
        hit, names = set(), set()
        for window, owners in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= owners
        assert (row.n_words, row.n_hit, row["items"]) == (len(found), len(hit), sorted(str(n) for n in names if n is not None))
    assert sum(r.n_hit > 0 for r in rows) >= 2
    assert decontamination.benchmark_hits(empty, benchmark).count() == 0
    assert decontamination.benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_near_duplicates(docs, empty):
    texts = texts_of(docs)
    sets = {}
    for i, text in texts.items():
        found = text.lower().split()
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    part = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                part[a] = part[b] = min(part[a], part[b])
    rows = near_duplicates.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), part[i]) for i in sets}
    assert any(part[i] != i for i in part)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_one_row_of_each_component_is_kept(spark):
    same, near, other = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    near = same + " end"
    rows = [(2, same), (2, same), (None, same), (3, near), (3, other), (4, None), (4, None), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(2, same), (3, other), (4, None), (4, None), (None, "alone")], key=str)


def test_count_tree_loses_no_pair():
    rng = np.random.default_rng(3)
    points = rng.poisson(2, (120, 16))
    points[60:] = np.maximum(points[:60] + rng.integers(-1, 2, (60, 16)), 0)
    found = {tuple(sorted(p)) for p in count_tree.CountTree(points).pairs(75).tolist()}
    for i, j in itertools.combinations(range(120), 2):
        shared = int(np.minimum(points[i], points[j]).sum())
        assert ((i, j) in found) == (100 * shared >= 75 * (points[i].sum() + points[j].sum() - shared))


def test_repeats(docs, empty):
    texts, seen, expected = texts_of(docs), set(), {}
    for i in sorted(texts):
        found = WORDS.findall(texts[i])
        cut = set()
        for k in range(len(found) - 19):
            window = tuple(found[k : k + 20])
            cut |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(found), len(cut), " ".join(w for k, w in enumerate(found) if k not in cut))
    rows = repeats.remove_repeats(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == expected
    assert sum(e[1] for e in expected.values()) > 0
    assert repeats.remove_repeats(empty).count() == 0


def test_base_spans_and_tagger():
    # All addresses and numbers here are made up for the test.
    text = "é ann.b@mail.example 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111, call +1 (555) 010-2233 a@b 300"
    spans = personal.base_spans(text)
    assert [(kind, text[a:b]) for a, kind, b in spans] == [
        ("email", "ann.b@mail.example"),
        ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-2233"),
    ]
    rng = random.Random(7)
    prose = [t for t in made_up_texts(4, 80) if t]
    model = personal.train_tagger([*prose, *(f"{t[:80]} {personal.made_up_value('phone', rng)} {t[80:160]}" for t in prose)])
    found = 0
    for k in range(80):
        value = personal.made_up_value(personal.KINDS[k % 4], rng)
        block = next(words.blocks(pa.array([f"{prose[k % 40][:300]} {value} {prose[k % 37][:300]}"])))
        text = block.data.tobytes().decode()
        found += value in [text[a:b] for a, _, b in personal.all_spans(model, block)[0][1]]
    assert found >= 72
    assert personal._mask("call 12 or 34", [(5, "phone", 7), (11, "card", 13)]) == "call <phone> or <card>"


def test_source_mix(spark, docs, empty):
    rows = mixing.copies_per_document(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    sizes = {r.doc_id: r["size"] for r in rows}
    assert sizes == {i: len(WORDS.findall(t)) for i, t in texts_of(docs).items()}
    assert sorted(map(str, rows)) == sorted(map(str, mixing.copies_per_document(docs.repartition(5)).collect()))
    # Weights 5, 2, 1: a may take 300 of 1,100 words at most, b and c share the rest 2 to 1.
    targets = mixing.source_targets(spark.createDataFrame([("a", 100), ("b", 500), (None, 500)], "source string, size long"))
    assert {r.source: round(r.target, 3) for r in targets.collect()} == {"a": 300.0, "b": round(800 * 2 / 3, 3), None: round(800 / 3, 3)}
    assert mixing.copies_per_document(empty).count() == 0


def test_token_counts(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder, texts = sentencepiece.SentencePieceProcessor(model_file=path), texts_of(docs)
    expected = {i: (len(t.encode()), len(encoder.encode(t))) for i, t in texts.items()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.token_counts(docs, path, chunk=40, overlap=4).collect()} == expected
    with open(path, "rb") as file:
        counter = tokens.TokenCounter(file.read(), chunk=50, overlap=2)
    for text in ("x" * 900, " " * 700, "日本𓀀" * 90 + "\n\n  a", "<s> a </s>" * 30):
        assert counter.count(text) == len(encoder.encode(text))


def test_rule_ledger(docs, empty):
    ledger = rules.rule_ledger(docs)
    texts = texts_of(docs)
    for row in ledger.collect():
        found = WORDS.findall(texts[row.doc_id])
        windows = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
    by_rule = {r.rule: r for r in rules.ablation(ledger, rules.BASE).collect()}
    assert by_rule["too_few_words"].failed == ledger.where("n_words < 50").count()
    assert rules.rule_ledger(empty).count() == 0


def test_repeats_count_despite_alike_hashes(spark):
    # Hashes of the windows that begin with these two words are equal in 40 bits.
    text = "w3370713 b c x w3610234 b c y w3370713 b c"
    assert rules.rule_ledger(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().n_repeat_words == 6


def test_license_notices(spark, empty):
    rows = [(1, "é Released under the new MIT License. More."), (2, "all rights are not reserved for the people"), (3, None), (4, "Licensed under\nthe Apache License, Version 2.0")]
    found = {r.doc_id: [(n.license, n.start) for n in r.notices] for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {1: [("MIT", 2)], 2: [], 3: [], 4: [("Apache-2.0", 0)]}
    assert licenses.align([1, 2, 9, 3, 4], [1, 2, 3, 4]) == [(0, 0), (1, 1), (3, 2), (4, 3)]
    assert licenses.license_notices(empty).count() == 0


def licenses_in(text: str, **options) -> list[str]:
    finder = licenses.NoticeFinder(options.pop("notices", licenses.NOTICES), 0.8, **options)
    return [n["license"] for n in finder.find(next(words.blocks(pa.array([text]))))[0]]


def test_deciding_words_of_a_license_stand_together():
    notices = (("GPL-3", "This work is licensed under the [GNU General Public License, version 3]"), ("NC", "Licensed under [CC BY-NC 4.0]"), ("MIT", "Released under the [MIT License]"))
    for text in ("GNU Lesser General Public License, version 3", "GNU Affero General Public License, version 3", "GNU General Public License, version 2"):
        assert licenses_in(f"This work is licensed under the {text}", notices=notices) == []
    for text in ("Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Released under the BSD License"):
        assert licenses_in(text, notices=notices) == []
    assert "Apache-2.0" not in licenses_in("Licensed under the Mozilla Public License, Version 2.0")
    longer = (*notices, ("GPL-3+", "This work is licensed under the [GNU General Public License, version 3 or later]"))
    assert licenses_in("Work licensed under the GNU General Public License, version 3 or later, or released under the MIT License", notices=longer) == ["GPL-3+", "MIT"]


def test_common_licenses_and_whole_texts():
    expected = {
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0-only",
        "under the GNU Lesser General Public License version 2.1 or later": "LGPL-2.1-or-later",
        "Licensed under the GNU Affero General Public License, version 3": "AGPL-3.0-only",
        "licensed under GPLv2+": "GPL-2.0-or-later",
        "Licensed under the Mozilla Public License, Version 2.0": "MPL-2.0",
        "Released under the 2-clause BSD license": "BSD-2-Clause",
        "Released under the BSD License": "LicenseRef-BSD",
        "Released under the ISC License": "ISC",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
    }
    assert {text: licenses_in(text) for text in expected} == {text: [name] for text, name in expected.items()}
    assert licenses_in("Under the bridge, under MIT supervision, a license was granted.") == []
    texts = licenses.license_texts()
    finder = licenses.NoticeFinder(licenses.NOTICES, 0.8, texts)
    for name, text in texts:
        some = text.split()
        for share in (1, 0.7):
            block = next(words.blocks(pa.array(["Before it. " + " ".join(some[: int(share * len(some))])])))
            found = finder.find(block)[0]
            assert [n["license"] for n in found] == [name] and abs(found[0]["coverage"] - share) < 0.05


def test_toxicity_and_quality_on_held_out_texts(docs):
    rng = random.Random(9)
    prose = [t for t in made_up_texts(6, 700) if t and len(t.split()) > 20]
    # The insult and its endings are invented; they mark a text as toxic in this test.
    toxic = [(t if k % 3 else f"{t[:40]} zorgle{rng.choice(['n', 'st', 'd', 'r'])} {t[40:]}", int(k % 3 == 0)) for k, t in enumerate(prose)]
    field = toxicity.train_field(toxic[:450])
    spark = docs.sparkSession
    held_out = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(toxic[450:])], "doc_id int, text string")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(held_out, field).collect()}
    assert sum((scores[k] >= 0.7) == bool(y) for k, (_, y) in enumerate(toxic[450:])) >= 0.95 * len(scores)

    junk = [(t if k % 3 else t + " ### ".join(t.upper().split()[:60]), int(k % 3 != 0)) for k, t in enumerate(prose)]
    model = quality.train_scorer(junk[:450])
    held_out = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(junk[450:])], "doc_id int, text string")
    scores = {r.doc_id: r.score for r in quality.quality_scores(held_out, model).collect()}
    assert sum((scores[k] >= 0.5) == bool(y) for k, (_, y) in enumerate(junk[450:])) >= 0.95 * len(scores)
    for scored in (toxicity.toxicity_scores(docs, field), quality.quality_scores(docs, model)):
        assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == docs.count()
    assert toxicity.train_field([]).bias < 0 and quality.train_scorer([]) is None



@pytest.mark.parametrize("widest", [4, 1 << 8])
def test_families_are_joined_by_verified_links_only(monkeypatch, widest):
    """Also where sets have more members than bits."""
    monkeypatch.setattr(near_duplicates, "_WIDEST", widest)
    rng = np.random.default_rng(3)
    base = [np.unique(rng.integers(0, 1 << 52, 900, np.uint64)) for _ in range(3)]
    sets = []
    for k in range(60):
        kept = rng.choice(base[k % 3], rng.integers(700, 890), replace=False)
        sets.append(np.unique(np.concatenate([kept, rng.integers(0, 1 << 52, 60, np.uint64)])))
    group = [(s % np.uint64(near_duplicates.MARKS)).astype(int) for s in sets]
    counts = [np.bincount(g, minlength=near_duplicates.MARKS) for g in group]
    met = [
        {"node": k, "part": k, "counts": c.reshape(-1, near_duplicates.GROUPS).sum(0).astype("<u4").tobytes(), "marks": np.packbits(c > 0).tobytes(), "value": s.tobytes()}
        for k, (s, c) in enumerate(zip(sets, counts, strict=True))
    ]
    links = near_duplicates._Meeting(pa.array(met)).verified_links(75)
    shared = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b in itertools.combinations(range(60), 2)}
    linked = {p for p, n in shared.items() if 100 * n >= 75 * (len(sets[p[0]]) + len(sets[p[1]]) - n)}
    assert {tuple(sorted(p)) for p in links} <= linked

    def parts(pairs):
        part = list(range(60))
        for _ in part:
            for a, b in pairs:
                part[a] = part[b] = min(part[a], part[b])
        return part

    assert parts(links) == parts(linked) and len(links) == 60 - len(set(parts(links)))


def test_quality_features_of_a_text_do_not_depend_on_the_one_before():
    one, other = "a b c a b", "b a b c d"

    def features(texts):
        return quality.passages(next(words.blocks(pa.array(texts))))[0]

    assert (features([one, other])[1] == features([other])[0]).all()


def test_long_texts_are_told_apart():
    """Marks tell unrelated long texts apart, and find each pair that overlaps enough, also where one text has fewer marks."""
    rng = random.Random(5)
    texts = []
    for size in (900, 1300, 2500, 5000, 5200, 30_000):
        text = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(text), " ".join(text[: size * 4 // 5])]
    found = near_duplicates._Shingles(next(iter(words.blocks(pa.array(texts), most=len(texts)))), 5)
    counts, marks = found.points()
    assert len({len(m) for m in marks.to_pylist()}) > 3
    met = [{"node": i, "part": i, "counts": c, "marks": m} for i, (c, m) in enumerate(zip(counts.to_pylist(), marks.to_pylist(), strict=True))]
    pairs = near_duplicates._Meeting(pa.array(met)).likely_pairs(75)
    assert {tuple(sorted(p)) for p in pairs.tolist()} == {(i, i + 1) for i in range(0, len(texts), 2)}
