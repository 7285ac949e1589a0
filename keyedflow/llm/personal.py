"""Find and mask e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Exact patterns give the base spans.  A character-level tagger, trained on those spans and on made-up
values in spellings the patterns do not cover ("555-010-7788", "ann at mail dot test"), adds what it
finds beside them.  It reads every text in overlapping windows; each character takes its tag from the
window in which it stands furthest from an edge, and runs of tags are joined across windows.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import words
from keyedflow.llm.tables import read_table
from keyedflow.llm.tagger import CharTagger

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, str, int]  # start, kind, end: code points, end exclusive

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

WINDOW, MARGIN = 256, 24
_KNOWN = "@._%+-()#=:,;/[]\"'\n atdo"


def _char_classes() -> np.ndarray:
    """Class of each byte: padding is 0, then single characters, digits, capitals, others."""
    out = np.full(256, len(_KNOWN) + 5, np.uint8)
    out[128:] = len(_KNOWN) + 4
    out[ord("a") : ord("z") + 1] = len(_KNOWN) + 3
    out[ord("A") : ord("Z") + 1] = len(_KNOWN) + 2
    out[ord("0") : ord("9") + 1] = len(_KNOWN) + 1
    for i, c in enumerate(_KNOWN):
        out[ord(c)] = i + 1
    return out


_CLASSES = _char_classes()


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, leftmost and without overlap within a kind, in order."""
    out: list[Span] = []
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and _LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            last = found.end()
            out.append((start, "email", last))
        at = text.find("@", max(at + 1, last))
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")):
            out.append((found.start(), "ip", found.end()))
    for found in _CARD.finditer(text):
        if len(found[0]) <= 40:
            digits = found[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                out.append((found.start(), "card", found.end()))
    for found in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
            out.append((found.start(), "phone", found.end()))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[1])))


def made_up_value(kind: str, rng: random.Random) -> str:
    """An invented value, in a spelling that may lie outside the exact patterns."""
    n = "".join(rng.choices("0123456789", k=19))
    word = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(3)]
    if kind == "email":
        return rng.choice(["{0}.{1}@{2}.test", "{0}@{2}.example", "{0} at {2} dot test", "{0} (at) {2} (dot) test", "{0}{3}@{2}.test"]).format(*word, n[:2])
    if kind == "ip":
        return rng.choice([".", ".", " . "]).join(str(int(n[i : i + 3]) % 256) for i in (0, 3, 6, 9))
    if kind == "card":
        return rng.choice(["", " ", "-", "."]).join((n[:4], n[4:8], n[8:12], n[12:16]))
    return rng.choice(["+{0} ({1}) {2}-{3}", "({1}) {2}-{3}", "{1}-{2}-{3}", "+{0}{1}{2}{3}", "{1}.{2}.{3}"]).format(n[0], n[1:4], n[4:7], n[7:11])


def train_tagger(texts: list[str], length: int = 64, windows: int = 4000, seed: int = 11) -> CharTagger:
    """Fit on windows of the texts: base spans as they are, made-up values put in, and plain prose."""
    rng = random.Random(seed)
    texts = [t for t in texts if t] or ["plain words without anything else in them"]
    chars, tags = np.zeros((length, windows), np.uint8), np.zeros((length, windows), np.int64)
    spans = [(t, s) for t in texts for s in base_spans(t)]
    for k in range(windows):
        text = rng.choice(texts)
        at = rng.randrange(len(text))
        if k % 4 == 0 and spans:
            text, (start, _, _) = rng.choice(spans)
            at = max(0, start - rng.randint(0, length // 2))
        piece = text[at : at + length]
        found = [s for s in base_spans(piece)]
        if k % 4 == 1:
            kind = rng.choice(KINDS)
            value = made_up_value(kind, rng)
            cut = rng.randint(0, length // 2)
            head = piece[:cut].rstrip() + " "
            found = [s for s in base_spans(head) if s[2] < len(head)] + [(len(head), kind, len(head) + len(value))]
            piece = head + value + " " + piece[cut:].lstrip("0123456789")
            piece = piece[:length]
            found += [s for s in base_spans(piece) if s[0] > found[-1][2]]
        elif k % 8 == 2:  # numbers and keys that are nobody's data
            piece = rng.choice(["{0}. ", "in {1} ", "no {2} ", "key={3} "]).format(rng.randint(1, 99), rng.randint(1500, 2100), rng.randint(1, 10**5), hex(rng.getrandbits(96))[2:]) + piece
            found = base_spans(piece)
        raw = [c.encode()[0] if ord(c) < 128 else 200 for c in piece[:length]]
        chars[: len(raw), k] = _CLASSES[raw]
        for start, kind, end in found:
            tags[start : min(end, length), k] = KINDS.index(kind) + 1
    model = CharTagger(int(_CLASSES.max()) + 1, len(KINDS) + 1)
    model.fit(chars, tags)
    return model


def _tagged_runs(model: CharTagger, block: words.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges and tags of all runs that the tagger marks in the texts of a block."""
    size = block.text_ends - block.text_starts
    step = WINDOW - 2 * MARGIN
    pieces = np.where(size > 0, np.maximum(1, -(-(size - 2 * MARGIN) // step)), 0)
    text = np.repeat(np.arange(len(size)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    base, ends = block.text_starts[text] + nth * step, block.text_ends[text]
    classes = np.append(_CLASSES[block.data], np.uint8(0))
    where, tags = [np.zeros(0, np.int64)], [np.zeros(0, np.int8)]
    for some in np.array_split(np.arange(len(text)), max(1, len(text) // 2048)):
        index = base[some] + np.arange(WINDOW)[:, None]
        inside = index < ends[some]
        found = model.decode(model.emissions(classes[np.where(inside, index, len(block.data))]))
        place = np.arange(WINDOW)[:, None]
        mine = inside & ((place >= MARGIN) | (nth[some] == 0)) & ((place < WINDOW - MARGIN) | (nth[some] == pieces[text[some]] - 1))
        hit = mine & (found > 0)
        where.append(index[hit])
        tags.append(found[hit])
    at, tag = np.concatenate(where), np.concatenate(tags)
    order = np.argsort(at)
    at, tag = at[order], tag[order]
    owner = np.searchsorted(block.text_ends, at, "right")
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(tag) != 0) | (np.diff(owner) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    return at[first], at[last] + 1, tag[first]


def _is_plausible(value: str, kind: str) -> bool:
    digits = sum("0" <= c <= "9" for c in value)
    if kind == "email":
        return bool(re.fullmatch(r"[\w.%+-]+ ?(@|\(at\)|at) ?[\w-]+( ?(\.|\(dot\)|dot) ?[\w-]+)+", value)) and ("@" in value or "dot" in value)
    low, high = {"ip": (4, 12), "card": (12, 19), "phone": (9, 15)}[kind]
    return low <= digits <= high and bool(re.fullmatch(r"[0-9 ().+-]+", value)) and (kind != "ip" or value.count(".") == 3)


def all_spans(model: CharTagger, block: words.Block) -> list[tuple[list[Span], list[Span]]]:
    """Base spans and all spans of each text of a block."""
    hint = np.zeros(256, bool)
    hint[[ord(c) for c in "@0123456789"]] = True
    hints = np.flatnonzero(hint[block.data])
    has = np.searchsorted(hints, block.text_ends) > np.searchsorted(hints, block.text_starts)
    starts, ends, tags = _tagged_runs(model, block)
    owner = np.searchsorted(block.text_ends, starts, "right")
    out: list[tuple[list[Span], list[Span]]] = [([], [])] * len(has)
    for i in np.union1d(np.flatnonzero(has), owner).tolist():
        raw = block.data[block.text_starts[i] : block.text_ends[i]].tobytes()
        text = raw.decode()
        base = base_spans(text)
        more = []
        for k in np.flatnonzero(owner == i).tolist():
            a, b = int(starts[k] - block.text_starts[i]), int(ends[k] - block.text_starts[i])
            value = raw[a:b].decode(errors="ignore").strip(" ")
            start = len(raw[:a].decode(errors="ignore")) + len(raw[a:b]) - len(raw[a:b].lstrip(b" "))
            kind, end = KINDS[tags[k] - 1], start + len(value)
            if _is_plausible(value, kind) and not any(s < end and start < e for s, _, e in base):
                more.append((start, kind, end))
        out[i] = (base, sorted(base + more, key=lambda s: (s[0], KINDS.index(s[1]))))
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def personal_spans(docs: DataFrame, model: CharTagger, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: id, ``base`` and ``spans``, each ``kind:start:end`` joined by commas.

    Null and empty texts have no spans.  Offsets are code points, ends exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(words.text_column(batch)):
                found = all_spans(shared.value, block)
                yield pa.record_batch(
                    {
                        "id": words.text_column(batch, "id").slice(block.first, len(found)),
                        "base": pa.array([_listed(base) for base, _ in found], pa.string()),
                        "spans": pa.array([_listed(every) for _, every in found], pa.string()),
                    }
                )

    slim = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {id_type}, base string, spans string").withColumnRenamed("id", id_col)


def fit(docs: DataFrame, most: int = 1000) -> CharTagger:
    """Train on at most ``most`` documents, half of them with signs of personal data; the sample is stable."""
    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null").withColumn("key", F.xxhash64("text"))
    halves = [texts.where(F.col("text").rlike("[@0-9]")), texts]
    rows = [half.orderBy("key").limit(most // 2).collect() for half in halves]
    return train_tagger([r.text for half in rows for r in half])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the exact patterns, their digest and all spans."""
    docs = read_table(spark, data_dir, "documents")
    spans = personal_spans(docs, fit(docs))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return spans.select("doc_id", *counts, F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with each span replaced by its kind, like ``<email>``; other texts are unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(fit(docs))

    @F.pandas_udf("string")
    def masked(texts):
        array = pa.array(texts, pa.string(), from_pandas=True)
        out = array.to_pylist()
        for block in words.blocks(array):
            for i, (_, spans) in enumerate(all_spans(model.value, block), block.first):
                if spans:
                    out[i] = _mask(out[i], spans)
        return texts.__class__(out, dtype=object)

    text = masked(F.col("text").cast("string"))
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def _mask(text: str, spans: list[Span]) -> str:
    """Overlapping spans are masked as one, under the kind that starts first."""
    out, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            out += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join([*out, text[last:]])
