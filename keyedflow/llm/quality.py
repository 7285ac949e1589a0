"""Score document quality by attention over passages (multiple-instance learning).

Every text is cut into passages of equal length.  Each passage is described by its character and
repetition statistics and encoded; gated attention, learned from document labels alone, weighs the
passages, and the weighted encoding gives the document's score.  A page of good prose with one
long run of junk is therefore judged by the junk, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import words
from keyedflow.llm.samples import labelled_sample
from keyedflow.llm.tables import in_fold, read_table

PASSAGE_WORDS = 40
#: A document is predicted to be good from this score on.
GOOD_FROM = 0.3

_SIGNS = [b"#*$%&<>", b"|", b"!", b".", b",;:?", b"0123456789", b"\n", b"{}[]()=_/\\@\"'"]


def passages(block: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and the index of each text's first one; a text has one at least."""
    found = words.split_words(block)
    count = found.last - found.first
    pieces = np.maximum(1, -(-count // PASSAGE_WORDS))
    head = np.cumsum(pieces) - pieces
    text = np.repeat(np.arange(len(count)), pieces)
    a = found.first[text] + (np.arange(len(text)) - head[text]) * PASSAGE_WORDS
    b = np.minimum(a + PASSAGE_WORDS, found.last[text])
    edges = np.append(found.starts, len(block.data))
    from_byte = np.where(b > a, edges[a], block.text_ends[text])
    to_byte = np.where(b == found.last[text], block.text_ends[text], edges[b])

    def within(positions: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)

    data = block.data
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    size = np.maximum(to_byte - from_byte, 1)
    n = np.maximum(b - a, 1)
    columns = [within(np.flatnonzero(upper), from_byte, to_byte) / size]
    for signs in _SIGNS:
        table = np.zeros(256, bool)
        table[list(signs)] = True
        columns.append(within(np.flatnonzero(table[data]), from_byte, to_byte) / size)
    owner = found.text_of()
    for lag in (1, 2, 3):
        same = np.flatnonzero((found.hashes[lag:] == found.hashes[:-lag]) & (owner[lag:] == owner[:-lag])) + lag
        columns.append(within(same, a, b) / n)
    columns += [np.minimum(size / n, 40) / 10, n / PASSAGE_WORDS, np.log1p(count)[text] / 10]
    return np.sqrt(np.stack(columns, 1)), head


class PassageAttention:
    """One hidden layer, gated attention and a logistic output, trained with Adam."""

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

        self.mean, self.spread = np.zeros(inputs), np.ones(inputs)
        self.weights = [start(inputs, hidden), np.zeros(hidden), start(hidden, hidden), start(hidden, hidden), start(hidden), start(hidden), np.zeros(1)]

    def forward(self, x: np.ndarray, head: np.ndarray) -> dict[str, np.ndarray]:
        w1, b1, v, u, gate, out, bias = self.weights
        x = (x - self.mean) / self.spread
        h = np.tanh(x @ w1 + b1)
        tan, sig = np.tanh(h @ v), 1 / (1 + np.exp(-(h @ u)))
        pull = np.exp(np.clip((tan * sig) @ gate, -30, 30))
        size = np.diff(np.append(head, len(x)))
        share = pull / np.repeat(np.add.reduceat(pull, head), size)
        z = np.add.reduceat(share[:, None] * h, head)
        score = 1 / (1 + np.exp(-np.clip(z @ out + bias, -30, 30)))
        return {"x": x, "h": h, "tan": tan, "sig": sig, "share": share, "z": z, "score": score, "size": size}

    def fit(self, x: np.ndarray, head: np.ndarray, label: np.ndarray, rounds: int = 150, rate: float = 0.03) -> None:
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-3
        firsts, seconds = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for k in range(1, rounds + 1):
            slopes = self._slopes(self.forward(x, head), label)
            for i, g in enumerate(slopes):
                g = g + 1e-4 * self.weights[i]
                firsts[i] = 0.9 * firsts[i] + 0.1 * g
                seconds[i] = 0.999 * seconds[i] + 0.001 * g**2
                self.weights[i] = self.weights[i] - rate * (firsts[i] / (1 - 0.9**k)) / (np.sqrt(seconds[i] / (1 - 0.999**k)) + 1e-8)

    def _slopes(self, f: dict[str, np.ndarray], label: np.ndarray) -> list[np.ndarray]:
        w1, _, v, u, gate, out, _ = self.weights
        off = (f["score"] - label) / len(label)
        dz = np.repeat(off[:, None] * out, f["size"], 0)
        dh = f["share"][:, None] * dz
        dshare = (dz * (f["h"] - np.repeat(f["z"], f["size"], 0))).sum(1) * f["share"]
        dgated = dshare[:, None] * gate
        dtan = dgated * f["sig"] * (1 - f["tan"] ** 2)
        dsig = dgated * f["tan"] * f["sig"] * (1 - f["sig"])
        dh = (dh + dtan @ v.T + dsig @ u.T) * (1 - f["h"] ** 2)
        return [f["x"].T @ dh, dh.sum(0), f["h"].T @ dtan, f["h"].T @ dsig, (f["tan"] * f["sig"]).T @ dshare, f["z"].T @ off, np.array([off.sum()])]


def train_scorer(sample: list[tuple[str, int]]) -> PassageAttention | None:
    """Fit on labelled texts; ``None`` without any."""
    if not sample:
        return None
    parts = [passages(block) for block in words.blocks(pa.array([t for t, _ in sample], pa.string()), 1 << 62)]
    x, head = parts[0]
    model = PassageAttention(x.shape[1])
    model.fit(x, head, np.array([y for _, y in sample], float))
    return model


def quality_scores(docs: DataFrame, model: PassageAttention | None, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: id, ``score`` (0 to 1), and the ``passage`` that weighed most with its ``attention``.

    A null or empty text is one passage without words.  Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for block in words.blocks(words.text_column(batch)):
                n = len(block.text_starts)
                score, top, weight = np.full(n, 0.5), np.zeros(n, np.int32), np.zeros(n)
                if model is not None:
                    x, head = passages(block)
                    found = model.forward(x, head)
                    score, weight = found["score"], np.maximum.reduceat(found["share"], head)
                    best = np.flatnonzero(found["share"] == np.repeat(weight, found["size"]))
                    owner = np.repeat(np.arange(n), found["size"])[best]
                    _, first = np.unique(owner, return_index=True)
                    top = (best[first] - head).astype(np.int32)
                yield pa.record_batch(
                    {"id": words.text_column(batch, "id").slice(block.first, n), "score": pa.array(score), "passage": pa.array(top), "attention": pa.array(weight)}
                )

    slim = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {id_type}, score double, passage int, attention double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str, most: int = 2500) -> DataFrame:
    """The quality score of every document.

    Trained on at most ``most`` labelled documents; a fifth of all documents is never trained on.
    """
    docs = read_table(spark, data_dir, "documents")
    model = train_scorer(labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", most, (5, 0)))
    return quality_scores(docs, model).select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"), "passage", "attention"
    )
