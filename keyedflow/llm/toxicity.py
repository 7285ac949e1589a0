"""Tag toxic words with a linear-chain conditional random field and score whole documents.

Only documents carry labels.  Word labels are derived from them: the fewest word forms or
beginnings of words that occur in toxic documents and not in others, and together explain the toxic
ones, mark toxic words.  The field is trained on those tags in numpy.  Its forward-backward
marginals give each word a probability; the highest of a document is its score, and words above
one half are reported with their offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import words
from keyedflow.llm.samples import labelled_sample, return_freed_memory
from keyedflow.llm.tables import in_fold, read_table

#: Words in one chain; a longer text is tagged as several chains.
CHAIN = 64
_SLOTS = 1 << 22
_PREFIXES = (3, 4, 5, 6)
_SUFFIXES = (3, 5)
#: A document is labelled toxic from this score on.
TOXIC_FROM = 0.7


@dataclass
class Forms:
    """Distinct words of a block with their features, and which word is which."""

    found: words.Words
    keys: np.ndarray
    which: np.ndarray


@dataclass
class Sample:
    """Distinct words of all texts to learn from, by ascending hash, with their features; which word is which; and per text the range of its words."""

    hashes: np.ndarray
    keys: np.ndarray
    which: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def text_of(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first), dtype=np.int32), self.last - self.first)


def _slots(keys: np.ndarray) -> np.ndarray:
    """Where the weights of the features stand."""
    return (keys >> np.uint64(65 - _SLOTS.bit_length())).astype(np.int32)


def _forms(block: words.Block) -> Forms:
    found = words.split_words(block, words.ALPHANUMERIC, lower=True)
    _, at, which = np.unique(found.hashes, return_index=True, return_inverse=True)
    starts, ends = found.starts[at], found.ends[at]
    data = np.where((block.data >= 65) & (block.data <= 90), block.data + 32, block.data).astype(np.uint8)
    parts = [found.hashes[at]]
    parts += [words.hash_spans(data, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in _PREFIXES]
    parts += [words.hash_spans(data, np.maximum(ends - n, starts), ends) + np.uint64(99 + n) for n in _SUFFIXES]
    return Forms(found, words.mix(np.stack(parts, 1)), which)


def _sample(texts: pa.Array) -> Sample:
    """The words of all texts.  They are split block by block, so only one number is kept for each word."""
    hashes, keys, which, first, last, many, forms_before = [], [], [], [], [], 0, 0
    for block in words.blocks(texts):
        forms = _forms(block)
        names = np.empty(len(forms.keys), np.uint64)
        names[forms.which] = forms.found.hashes
        hashes.append(names)
        keys.append(forms.keys)
        which.append((forms.which + forms_before).astype(np.int32))
        first.append(forms.found.first + many)
        last.append(forms.found.last + many)
        many, forms_before = many + len(forms.which), forms_before + len(names)
    distinct, at, same = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    same = same.astype(np.int32)
    return Sample(distinct, np.concatenate(keys)[at], np.concatenate([same[part] for part in which]), np.concatenate(first), np.concatenate(last))


def _chains(found: words.Words | Sample) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes by position in the chain and chain, -1 beyond its end."""
    count = found.last - found.first
    pieces = -(-count // CHAIN)
    text = np.repeat(np.arange(len(count)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = found.first[text] + nth * CHAIN
    index = at[None, :] + np.arange(CHAIN)[:, None]
    return np.where(index < found.last[text][None, :], index, -1), text


@dataclass
class Field:
    """Weights of word features and of the steps between plain (0) and toxic (1) words."""

    weights: np.ndarray
    bias: float
    steps: np.ndarray

    def scores(self, forms: Forms) -> np.ndarray:
        return (self.weights[_slots(forms.keys)].sum(1) + self.bias)[forms.which]

    def marginals(self, score: np.ndarray, chains: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
        """Probability of each word to be toxic; adds expected steps to ``pairs`` when given."""
        there = chains >= 0
        lift = np.exp(np.clip(np.where(there, score[chains], 0.0), -30, 30))
        step = np.exp(self.steps)
        length, many = chains.shape
        ahead, behind = np.empty((length, many)), np.ones((length, many))  # odds of toxic, from the left and from the right
        odds = lift[0]
        for t in range(length):
            if t:
                odds = lift[t] * (step[0, 1] + odds * step[1, 1]) / (step[0, 0] + odds * step[1, 0])
            ahead[t] = odds
        for t in range(length - 2, -1, -1):
            nxt = lift[t + 1] * behind[t + 1]
            behind[t] = np.where(there[t + 1], (step[1, 0] + step[1, 1] * nxt) / (step[0, 0] + step[0, 1] * nxt), 1.0)
        if pairs is not None:
            nxt, both = lift[1:] * behind[1:], there[1:]
            joint = [
                lambda: np.full_like(nxt, step[0, 0]),
                lambda: step[0, 1] * nxt,
                lambda: ahead[:-1] * step[1, 0],
                lambda: ahead[:-1] * step[1, 1] * nxt,
            ]
            total = joint[0]()
            for part in joint[1:]:
                total += part()
            pairs += np.array([(part() / total * both).sum() for part in joint]).reshape(2, 2)  # one at a time, to take less memory
        odds = ahead * behind
        out = np.empty(len(score))
        out[chains[there]] = (odds / (1 + odds))[there]
        return out


def _distinct_texts(sample: Sample) -> np.ndarray:
    """Texts that are no near copies of an earlier one: their smallest hashes of three words differ."""
    seen: set[tuple[int, int]] = set()
    keep = []
    salts = words.mix(np.arange(1, 5, dtype=np.uint64))
    for i, (a, b) in enumerate(zip(sample.first, sample.last, strict=True)):
        runs = words.grams(sample.hashes[sample.which[a:b]], 3)
        marks = [(k, int(words.mix(runs ^ salt).min())) for k, salt in enumerate(salts)] if len(runs) else []
        if not seen.intersection(marks):
            keep.append(i)
        seen.update(marks)
    return np.array(keep, np.int64)


def _toxic_forms(sample: Sample, toxic: np.ndarray) -> np.ndarray:
    """Whether each word form has one of the features that explain the toxic documents.

    Features seen in many toxic documents and (almost) no other count at once; the documents left
    are explained greedily, by the feature that most of them share.  A feature must occur in so many
    toxic documents that fewer than one would do so alone by chance.
    """
    texts = _distinct_texts(sample)
    seen = [np.unique(sample.which[sample.first[i] : sample.last[i]]) for i in texts]
    owner, form = np.repeat(texts, [len(forms) for forms in seen]), np.concatenate(seen)
    rate = toxic[texts].mean()
    by_count, docs, keys = np.zeros(len(toxic) + 1, np.int64), [], []
    for kind in sample.keys.T:  # one kind of feature at a time, as most of them are soon left out
        kind, local = np.unique(kind, return_inverse=True)
        pairs = np.unique(owner * len(kind) + local[form])
        doc, feature = pairs // len(kind), pairs % len(kind)
        total, plain = (np.bincount(feature[toxic[doc] == flag], minlength=len(kind)) for flag in (True, False))
        by_count += np.bincount(total + plain, minlength=len(by_count))
        telling = toxic[doc] & (plain <= 0.02 * total)[feature]
        docs.append(doc[telling])
        keys.append(kind[feature[telling]])
    docs, (keys, feature) = np.concatenate(docs), np.unique(np.concatenate(keys), return_inverse=True)
    if not len(keys):
        return np.zeros(len(sample.keys), bool)
    total = np.bincount(feature)
    least = next((k for k in range(3, len(by_count)) if by_count[k] * rate**k < 1), len(by_count))
    marks = total >= max(8, least)
    open_docs = np.ones(len(toxic), bool)
    open_docs[docs[marks[feature]]] = False
    while True:
        gain = np.bincount(feature[open_docs[docs]], minlength=len(keys))
        best = int(gain.argmax())
        if gain[best] < least:
            return np.isin(sample.keys, keys[marks]).any(1)
        marks[best] = True
        open_docs[docs[feature == best]] = False


@dataclass
class Lesson:
    """Chains of tagged words to learn from.  Their words are numbered anew; ``steps`` counts the steps between tags."""

    chains: np.ndarray
    tags: np.ndarray
    which: np.ndarray
    keys: np.ndarray
    steps: np.ndarray


def _lesson(seen: Sample, toxic: np.ndarray, most_chains: int) -> Lesson:
    """Every chain with a toxic word, and others up to ``most_chains``, spread over all texts."""
    tags = _toxic_forms(seen, toxic)[seen.which] & toxic[seen.text_of()]
    chains, text = _chains(seen)
    telling = (tags[chains] & (chains >= 0)).any(0)
    others = np.flatnonzero(~telling & ~toxic[text])
    others = others[:: max(1, -(-len(others) // most_chains))]
    chains = chains[:, np.concatenate([np.flatnonzero(telling), others])]
    there = chains >= 0
    y, both = there & tags[chains], there[1:]
    steps = np.array([[(both & (y[:-1] == i) & (y[1:] == j)).sum() for j in (False, True)] for i in (False, True)], float)

    used, local = np.unique(chains[there], return_inverse=True)
    chains = np.where(there, 0, -1).astype(np.int32)
    chains[there] = local
    forms, which = np.unique(seen.which[used], return_inverse=True)
    return Lesson(chains, tags[used], which.astype(np.int32), seen.keys[forms], steps)


def train_field(sample: list[tuple[str, int]], rounds: int = 40, most_chains: int = 12_000) -> Field:
    """Fit the field on labelled texts; without any toxic text every word is plain.

    It sees every chain with a toxic word, and others up to ``most_chains``, spread over all texts.
    """
    field = Field(np.zeros(_SLOTS), -6.0, np.zeros((2, 2)))
    toxic = np.array([bool(y) for _, y in sample])
    if not toxic.any():
        return field
    seen = _sample(pa.array([t for t, _ in sample], pa.string()))
    if not len(seen.which):
        return field
    lesson = _lesson(seen, toxic, most_chains)
    del seen
    return_freed_memory()
    chains, tags, which, observed = lesson.chains, lesson.tags, lesson.which, lesson.steps
    slots, names = np.unique(_slots(lesson.keys), return_inverse=True)
    names = names.reshape(lesson.keys.shape)
    weights, bias, steps = np.zeros(len(slots)), field.bias, field.steps
    firsts, seconds = [np.zeros(len(slots)), 0.0, np.zeros((2, 2))], [np.zeros(len(slots)), 0.0, np.zeros((2, 2))]
    scale = max(1.0, float(tags.sum()))
    for k in range(1, rounds + 1):
        expected = np.zeros((2, 2))
        field = Field(weights, bias, steps)
        miss = tags - field.marginals((weights[names].sum(1) + bias)[which], chains, expected)
        by_form = np.bincount(which, miss, len(names))
        slope = np.bincount(names.ravel(), np.repeat(by_form, names.shape[1]), len(slots))
        moves = []
        for i, g in enumerate([slope / scale - 1e-4 * weights, miss.sum() / scale, (observed - expected) / scale]):  # Adam
            firsts[i] = 0.9 * firsts[i] + 0.1 * g
            seconds[i] = 0.99 * seconds[i] + 0.01 * g**2
            moves.append(0.3 * (firsts[i] / (1 - 0.9**k)) / (np.sqrt(seconds[i] / (1 - 0.99**k)) + 1e-4))
        weights, bias, steps = weights + moves[0], bias + moves[1], steps + moves[2]
    full = np.zeros(_SLOTS)
    full[slots] = weights
    return Field(full, bias, steps)


def _spans(block: words.Block, found: words.Words, toxic: np.ndarray, first: np.ndarray) -> list[list[dict]]:
    """Code-point offsets of toxic words for each text."""
    out: list[list[dict]] = [[] for _ in first]
    if len(toxic):
        heads = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
        for i, text in zip(toxic.tolist(), (np.searchsorted(found.last, toxic, "right")).tolist(), strict=True):
            base = heads[block.text_starts[text]]
            out[text].append({"start": int(heads[found.starts[i]] - base), "end": int(heads[found.ends[i]] - base)})
    return out


def toxicity_scores(docs: DataFrame, field: Field, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each row with its ``score`` and the ``toxic_words`` (offsets in code points).

    Null and empty texts, and texts without words, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Field(field.weights.astype(np.float32), field.bias, field.steps))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            for block in words.blocks(words.text_column(batch, "_text")):
                forms = _forms(block)
                found, n = forms.found, len(block.text_starts)
                chance = model.marginals(model.scores(forms), _chains(found)[0]) if len(found.starts) else np.zeros(0)
                score = np.zeros(n)
                np.maximum.at(score, found.text_of(), chance)
                spans = _spans(block, found, np.flatnonzero(chance > 0.5), found.first)
                rows = batch.slice(block.first, n)
                columns = [rows.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(score), pa.array(spans, pa.list_(span))], [*keep, "score", "toxic_words"])

    slim = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in slim.schema.fields[:-1])
    return slim.mapInArrow(run, f"{kept}, score double, toxic_words array<struct<start: int, end: int>>")


def fit(spark: SparkSession, docs: DataFrame, data_dir: str, most: int = 4000) -> Field:
    """Train on at most ``most`` labelled documents, none of them from the held-out third."""
    field = train_field(labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic", most, (3, 1)))
    return_freed_memory()
    return field


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; a third of all documents is never trained on."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity_scores(docs, fit(spark, docs, data_dir))
    return scores.select(
        "doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_words"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not predicted to be toxic, unchanged, whatever their columns and ids."""
    numbered = [f"_{i}" for i in range(len(docs.columns))]  # no column may be taken for a result
    rows = docs.toDF(*numbered).withColumn("text", F.col(numbered[docs.columns.index("text")]))
    scores = toxicity_scores(rows, fit(spark, docs, data_dir), tuple(numbered)).where(F.col("score") < TOXIC_FROM)
    return scores.select(*[F.col(n).alias(name) for n, name in zip(numbered, docs.columns, strict=True)])
