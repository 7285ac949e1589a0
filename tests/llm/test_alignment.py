"""Token alignment against comparing every two tokens of a text."""

import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyedflow.llm import alignment
from tests.llm.test_corpus import made_up_texts

SCHEMA = "doc_id long, text string, links string, a string, row_number string"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    """``(id, start, end)`` of tokens given as ``(id, bytes)``."""
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def compared(text, one, other):
    """Both sides' tokens, groups and links of a text, from whole-text encodings."""
    alphabet = alignment._byte_alphabet()
    a = [(i, bytes(alphabet[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids] if text else []
    b = []
    for i in other.encode(text) if text else []:
        piece = other.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if other.is_byte(i) else piece.replace("▁", " ").encode()))
    spelled = (" " + text).encode()
    if b"".join(x for _, x in a) != spelled or b"".join(x for _, x in b) != spelled:
        return [], [], "", Counter()
    a, b = spans(a), spans(b)
    links = Counter((i, j) for i, s, e in a for j, t, f in b if s < f and t < e)
    groups, at = [], 0
    for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, _, e in side if at < e <= cut) for side in (a, b)))
        at = cut
    return a, b, ";".join(groups), links


@pytest.fixture(scope="module")
def texts():
    special = ["<|endoftext|> and <s> </s>", "  two  blanks ", "\n\tx\r\n  y", "▁ a mark that pieces use", "naïve 中文 😀‍👩", "x y 　z", " a", "a ", "word " * 9000, "y" * 3000]
    return made_up_texts(6, 25) + special


def test_alignment_matches_comparing_all_tokens(spark, files, texts):
    one, other = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    short = [(i, t, "x", "y", "z") for i, t in enumerate(texts) if len(t or "") < 3001]
    docs = spark.createDataFrame([*short, short[8], (None, "no id", "x", "y", "z")], SCHEMA).repartition(3)
    aligned = alignment.aligned_tokens(docs, *files).withColumn("row", F.monotonically_increasing_id()).cache()
    want, documents = {}, Counter()
    for r in docs.collect():
        want[r.doc_id] = compared(r.text or "", one, other)
        documents.update(want[r.doc_id][3].keys())
    best = Counter()
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    rows = aligned.collect()
    assert len(rows) == docs.count()
    for r in rows:
        a, b, groups, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.groups) == (len(a), len(b), groups), r.doc_id
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert {(x.a, x.b): x.times for x in r.links} == dict(links)
    for most in (alignment.BROADCAST_ROWS, 0):
        alignment.BROADCAST_ROWS, before = most, alignment.BROADCAST_ROWS
        for r in alignment.with_usual_links(aligned).collect():
            links = want[r.doc_id][3]
            assert r.n_links == sum(links.values())
            assert r.n_best == sum(n for p, n in links.items() if documents[p] == best[p[0]])
            assert r.count_sum == sum(n * documents[p] for p, n in links.items())
        alignment.BROADCAST_ROWS = before


def test_long_texts_and_empty_tables(spark, files, texts):
    docs = spark.createDataFrame([(1, "word " * 200_000, "", "", "")], SCHEMA)
    row = alignment.aligned_tokens(docs, *files).first()
    assert row.n_a == row.n_b == 200_001 and row.n_groups == 200_001
    empty = alignment.aligned_tokens(docs.limit(0), *files).withColumn("row", F.monotonically_increasing_id())
    assert alignment.with_usual_links(empty).count() == 0
