"""What the driver holds while it fits models and shares tables."""

import random
import tracemalloc

import numpy as np

from keyedflow.llm import sketch, toxicity


def test_fitting_takes_few_bytes_a_word(monkeypatch):
    monkeypatch.setattr(toxicity, "_SLOTS", 1 << 12)
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(2000)]
    # Invented prose; an invented insult marks a text as toxic in this test.
    texts = [(" ".join(rng.choices(vocabulary, k=1000)) + " zorglen" * (k % 10 == 0), int(k % 10 == 0)) for k in range(1000)]
    tracemalloc.start()
    try:
        toxicity.train_field(texts, rounds=1, most_chains=500)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 * 1000 * len(texts)


def test_tables_are_shared_whole_though_received_in_parts(spark, monkeypatch):
    monkeypatch.setattr(sketch, "_AT_ONCE", 1 << 16)
    slots = np.random.default_rng(2).integers(0, 1 << 19, 3000)
    rows = spark.createDataFrame([(int(s),) for s in slots], "slot long")
    table = sketch.share_bits(rows, 1 << 19).value
    assert np.array_equal(np.flatnonzero(np.unpackbits(table, bitorder="little")), np.unique(slots))
