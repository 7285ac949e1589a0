"""The stages of the corpus pipeline on rows with null and repeated ids and with columns named like results."""

from collections import Counter

import pytest

from keyedflow.llm import decontamination, mixing, near_duplicates, personal, toxicity
from tests.llm.test_corpus import made_up_texts

CLASHING = ["score", "copies", "copy", "_row", "_id", "component_id", "n_hit", "spans", "_0"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


@pytest.fixture(scope="module")
def rows():
    """Distinct texts of at least ten words, some null ids, some ids given twice, and a few texts without words."""
    texts = [t for t in dict.fromkeys(made_up_texts(8, 80)) if t and len(t.split()) > 9]
    ids = [None if i % 7 == 0 else i // 2 if i % 5 == 0 else i for i in range(len(texts))]
    return [(i, t, "en", f"s{k % 3}" if k % 4 else None, len(t), *CLASHING) for k, (i, t) in enumerate(zip(ids, texts, strict=True))] + [
        (900, None, None, "s1", None, *CLASHING),
        (None, "", "en", None, 0, *CLASHING),
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rows):
    """Labels that call texts with an invented insult toxic, and a benchmark item found in one text."""
    path = str(tmp_path_factory.mktemp("stages"))
    labelled = [(10_000 + i, f"{r[1]} zorglen {r[1][:30]}" if i % 3 == 0 else r[1], int(i % 3 == 0)) for i, r in enumerate(rows * 6) if r[1]]
    spark.createDataFrame([(i, 1, y) for i, _, y in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, " ".join(rows[3][1].split()[:12])), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, [(i, t, "en", "s0", 0, *CLASHING) for i, t, _ in labelled]


def same(got, want):
    assert Counter(map(tuple, got)) == Counter(map(tuple, want))


def test_drop_toxic(spark, rows, folder):
    path, labelled = folder
    bad = [(5, "what a zorglen you are " + rows[0][1], "en", None, 1, *CLASHING), (None, "zorglen", "en", None, 1, *CLASHING)]
    docs = spark.createDataFrame(rows + bad + labelled, SCHEMA).repartition(4)
    kept = toxicity.drop_toxic(spark, docs, path)
    assert kept.columns == docs.columns
    same(kept.collect(), rows + [r for r in labelled if "zorglen" not in (r[1] or "")])


def test_keep_one_of_each(spark, rows):
    distinct = near_duplicates.near_duplicates(spark.createDataFrame([(k, r[1]) for k, r in enumerate(rows)], "doc_id long, text string"))
    alone = {r.component_id for r in distinct.collect()}
    docs = spark.createDataFrame([*rows, *rows[:9]], SCHEMA)
    kept = near_duplicates.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    found = Counter(map(tuple, kept.collect()))
    assert set(found) <= set(map(tuple, rows)) and len([r for r in found if r[1]]) == len(alone) - 2 and max(found.values()) == 1


def test_drop_contaminated(spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = decontamination.drop_contaminated(spark, docs, folder[0])
    assert kept.columns == docs.columns
    item = rows[3][1].split()[:12]
    windows = [" ".join(item[i : i + 10]) for i in range(3)]
    same(kept.collect(), [r for r in rows if not any(f" {w} " in f" {r[1]} " for w in windows)])


def test_mask_personal_data(spark, rows, folder):
    private = [(None, "write to jo@mail.test or 10.0.0.7 now", "en", None, 1, *CLASHING)]  # made up
    docs = spark.createDataFrame(rows + private, SCHEMA)
    masked = personal.mask_personal_data(spark, docs, folder[0])
    assert masked.columns == docs.columns
    found = masked.collect()
    assert len(found) == len(rows) + 1 and not any("jo@mail.test" in (r.text or "") or "10.0.0.7" in (r.text or "") for r in found)


def test_mix_documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_documents(spark, docs, "")
    assert mixed.columns == [*docs.columns, "_copy"]
    found = mixed.collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_documents(spark, docs.repartition(5), "").collect()))
    copies = Counter(tuple(r)[:-1] for r in found)
    assert set(copies) <= set(map(tuple, rows)) and max(copies.values()) <= 3
    assert all(r[-1] <= copies[tuple(r)[:-1]] for r in found)

    def words(some):
        return Counter({s: sum(len((r[1] or "").split()) for r in some if r[3] == s) for s in {r[3] for r in rows}})

    taken = words(found)
    for r in mixing.source_targets(spark.createDataFrame(list(words(rows).items()), "source string, size long")).collect():
        assert abs(taken[r.source] - r.target) <= 0.05 * r.target


def test_empty_documents(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for stage in (toxicity.drop_toxic, near_duplicates.keep_one_of_each, decontamination.drop_contaminated, personal.mask_personal_data, mixing.mix_documents):
        assert stage(spark, docs, folder[0]).count() == 0
