"""Link documents whose word shingles overlap, and group them into components.

Documents with equal shingle sets are one node.  Two sets that overlap enough share one of their
rarest shingles, so nodes meet under these, and only there.  Where they meet, their shingle counts per
hash group are points of an R-tree, whose bound leaves out pairs that cannot overlap enough.  Nodes that may
overlap enough, directly or through others, form a family.  The full sets of a family are brought together and
its pairs verified there.  Pairs within one component need no test: nodes are first compared with
a leader per shingle.  No step returns more links than it has nodes, however many of them are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import sketch, words
from keyedflow.llm.count_tree import CountTree, bound, enough
from keyedflow.llm.tables import read_table, written

#: Hash groups of the points in the R-tree, and of the marks that tell which finer groups a set has members in.
GROUPS, MARKS = 64, 1024
#: Most marks of a long text, which needs more of them to be told from others.  Beyond, whole sets are compared more often.
MOST_MARKS = 1 << 14
#: Texts in a block, so that a text's place and a 52-bit hash fit into one number and sort at once.
_TEXTS = 1 << 12
_ID_SLOTS = 1 << 26
_HASH_BITS = np.uint64(52)
_HASH_MASK = np.uint64((1 << 52) - 1)
#: A shingle seen so often counts as common, and texts meet under it only for want of rarer ones.
COMMON_FROM = 16
#: Nodes compared in one task under one shingle; more are compared block by block.
TOGETHER = 1024
#: Pairs whose marks are compared at once.
_AT_ONCE = 1 << 15
#: Most 64-bit words for the members of a set, so that a task's sets take 4 MB at most.
_WIDEST = 1 << 8


class _Shingles:
    """Distinct shingles of each text of a block, ascending within a text."""

    def __init__(self, block: words.Block, size: int):
        found = words.split_words(block, lower=True)
        count = found.last - found.first
        runs = np.flatnonzero(found.left() >= size)
        values = words.grams(found.hashes, size)[runs]
        owner = np.searchsorted(found.last, runs, "right")
        short = np.flatnonzero((count > 0) & (count < size))
        whole = [words.mix(words.grams(found.hashes[found.first[i] : found.last[i]], int(count[i])) + np.uint64(count[i])) for i in short]
        values, owner = np.concatenate([values, *whole]) >> np.uint64(12), np.concatenate([owner, short])
        placed = np.sort((owner.astype(np.uint64) << _HASH_BITS) | values)
        placed = placed[np.append(True, placed[1:] != placed[:-1])[: len(placed)]]
        self.values, self.owner = placed & _HASH_MASK, (placed >> _HASH_BITS).astype(np.int64)
        self.cuts = np.searchsorted(self.owner, np.arange(len(count) + 1))
        self.sizes = np.diff(self.cuts)

    def points(self) -> tuple[pa.Array, pa.Array]:
        """Per text how many shingles fall into each hash group, and a bit for each finer group that holds any."""
        n = len(self.sizes)
        group = (self.values % np.uint64(MARKS)).astype(np.int64)
        counts = np.bincount(self.owner * MARKS + group, minlength=n * MARKS).reshape(n, MARKS)
        marks = np.packbits(counts > 0, axis=1)
        counts = counts.reshape(n, -1, GROUPS).sum(1).astype("<u4")
        marks = [row.tobytes() for row in marks]
        for i in np.flatnonzero(self.sizes > MARKS * 6 // 5):
            # A power of two, so that many marks fold onto fewer, and at least five for six members.
            many = min(MOST_MARKS, 1 << (int(self.sizes[i]) * 5 // 6).bit_length())
            held = np.zeros(many, bool)
            held[(self.values[self.cuts[i] : self.cuts[i + 1]] % np.uint64(many)).astype(np.int64)] = True
            marks[i] = np.packbits(held).tobytes()
        return pa.array([row.tobytes() for row in counts], pa.binary()), pa.array(marks, pa.binary())

    def nodes(self) -> np.ndarray:
        """A hash of each text's whole set; 0 for an empty one."""
        mixed = np.concatenate([[np.uint64(0)], np.cumsum(words.mix(self.values))])
        return words.mix(mixed[self.cuts[1:]] - mixed[self.cuts[:-1]] + self.sizes.astype(np.uint64)).view(np.int64) * (self.sizes > 0)


def _profile_rows(size: int):
    """Per text its node, set size and counts per group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(words.text_column(batch), most=_TEXTS):
                found = _Shingles(block, size)
                counts, marks = found.points()
                yield pa.record_batch(
                    {
                        "id": words.text_column(batch, "id").slice(block.first, len(found.sizes)),
                        "node": pa.array(found.nodes()),
                        "n_shingles": pa.array(found.sizes, pa.int64()),
                        "counts": counts,
                        "marks": marks,
                    }
                )

    return run


def _rarest(found: _Shingles, common: np.ndarray | None, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each text so many of its rarest shingles that an overlap of ``percent`` must hold one; with owners."""
    keys = found.values >> np.uint64(1)
    if common is not None:
        keys |= sketch.is_set(common, sketch.slot_of(keys, 8 * len(common))).astype(np.uint64) << np.uint64(51)
    placed = np.sort((found.owner.astype(np.uint64) << _HASH_BITS) | keys)
    nth = np.arange(len(placed)) - found.cuts[found.owner]
    keep = nth < (found.sizes - -(-percent * found.sizes // 100) + 1)[found.owner]
    return placed[keep] & _HASH_MASK, found.owner[keep]


def _chosen(batch: pa.RecordBatch, wanted) -> pa.Array:
    """Texts of the batch whose slot is set in the shared table ``wanted``."""
    return words.text_column(batch).filter(pa.array(sketch.is_set(wanted.value, words.text_column(batch, "slot").to_numpy())))


def _key_slots(size: int, percent: int, wanted, common, counters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(_chosen(batch, wanted), most=_TEXTS):
                keys, _ = _rarest(_Shingles(block, size), common and common.value, percent)
                slots, count = np.unique(sketch.slot_of(keys, counters), return_counts=True)
                yield pa.record_batch({"slot": pa.array(slots, pa.int32()), "n": pa.array(count, pa.int32())})

    return run


def _key_rows(size: int, percent: int, wanted, common, counters: int, repeated):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(_chosen(batch, wanted), most=_TEXTS):
                found = _Shingles(block, size)
                keys, owner = _rarest(found, common.value, percent)
                met = sketch.is_set(repeated.value, sketch.slot_of(keys, counters))
                rows = np.unique(np.stack([keys[met].view(np.int64), found.nodes()[owner[met]]], 1), axis=0)
                yield pa.record_batch({"key": pa.array(rows[:, 0]), "node": pa.array(rows[:, 1])})

    return run


def _set_rows(size: int, wanted):
    """All members of the sets of texts whose ids are wanted (and of a few more)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(_chosen(batch, wanted), most=_TEXTS):
                found = _Shingles(block, size)
                members = [found.values[a:b].tobytes() for a, b in zip(found.cuts[:-1], found.cuts[1:], strict=True)]
                yield pa.record_batch({"node": pa.array(found.nodes()), "value": pa.array(members, pa.binary())})

    return run


def _table(rows: pa.Array, kind: str) -> np.ndarray:
    """Byte strings of one length as the rows of a table of numbers."""
    return np.frombuffer(b"".join(rows.to_pylist()), kind).reshape(len(rows), -1)


def _alone(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many bits of each row of the first table the second one lacks."""
    return np.bitwise_count(one & ~other).sum(1, dtype=np.int64)


class _Meeting:
    """Nodes that meet in one task, with the points and marks of their sets."""

    def __init__(self, met: pa.StructArray):
        column = dict(zip([f.name for f in met.type], met.flatten(), strict=True))
        self.node, self.part = column["node"].to_numpy(), column["part"].to_numpy()
        self.points = _table(column["counts"], "<u4")
        self.marks = [np.frombuffer(row, "<u8") for row in column["marks"].to_pylist()]
        self.values = column.get("value")
        _, self.root = np.unique(self.part, return_inverse=True)

    def likely_pairs(self, percent: int) -> np.ndarray:
        """Pairs of different parts that the R-tree lets through and whose marks allow enough overlap."""
        tree = CountTree(self.points)
        size = self.points.sum(1, dtype=np.int64)
        pairs = self.apart(tree.pairs(percent))
        kept = [pairs[:0]]
        width = np.array([len(row) for row in self.marks])
        narrower = width[pairs].min(1)
        for shared in np.unique(narrower).tolist():
            marks, alike = self.folded_marks(shared), pairs[narrower == shared]
            step = _AT_ONCE * MARKS // 64 // shared
            for at in range(0, len(alike), step):
                i, j = alike[at : at + step].T
                # A group with members of one set only stands for at least one that the other lacks.
                one, other = marks[i], marks[j]
                most = np.minimum(size[i] - _alone(one, other), size[j] - _alone(other, one))
                kept.append(alike[at : at + step][enough(most, size[i], size[j], percent)])
        return np.concatenate(kept)

    def folded_marks(self, width: int) -> np.ndarray:
        """The marks of all nodes that have so many or more, in so many 64-bit words; zeros for others."""
        out = np.zeros((len(self.marks), width), np.uint64)
        for i, row in enumerate(self.marks):
            if len(row) >= width:
                out[i] = row if len(row) == width else np.bitwise_or.reduce(row.reshape(-1, width))
        return out

    def apart(self, pairs: np.ndarray) -> np.ndarray:
        return pairs[self.root[pairs[:, 0]] != self.root[pairs[:, 1]]]

    def join(self, pairs: np.ndarray) -> list[tuple[int, int]]:
        """Join the parts of each pair; returns the pairs that did join two."""
        up = np.arange(self.root.max(initial=0) + 1)

        def top(x: int) -> int:
            while up[x] != x:
                up[x] = x = up[up[x]]
            return x

        used = []
        for i, j in pairs.tolist():
            a, b = top(self.root[i]), top(self.root[j])
            if a != b:
                up[max(a, b)] = min(a, b)
                used.append((self.node[i], self.node[j]))
        self.root = np.array([top(x) for x in range(len(up))])[self.root]
        return used

    def verified_links(self, percent: int) -> list[tuple[int, int]]:
        """Links between nodes that do overlap enough, as many as it takes to join their parts."""
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in self.values]
        size = np.array([len(s) for s in sets])
        _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times[member] > 1  # others are in no overlap
        place, owner = (np.cumsum(times > 1) - 1)[member[shared]], np.repeat(np.arange(len(sets)), size)[shared]
        many = np.bincount(owner, minlength=len(sets))
        # A bit for each shared member or, where these are too many, for several of them.
        width = min(_WIDEST, int((times > 1).sum()) // 64 + 1)
        exact = width < _WIDEST
        place %= width * 64
        order = np.argsort(owner * width + place // 64, kind="stable")
        word = (owner * width + place // 64)[order]
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        bits = np.zeros(len(sets) * width, np.uint64)
        if len(starts):
            bits[word[starts]] = np.bitwise_or.reduceat(np.uint64(1) << (place % 64).astype(np.uint64)[order], starts)
        bits = bits.reshape(len(sets), width)

        def most_shared(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            return np.minimum(many[i] - _alone(bits[i], bits[j]), many[j] - _alone(bits[j], bits[i]))

        def do_overlap(i: int, j: int) -> bool:
            return bool(enough(len(np.intersect1d(sets[i], sets[j], assume_unique=True)), size[i], size[j], percent))

        pairs, links, step = self.likely_pairs(percent), [], max(1, 2_000_000 // width)
        while len(pairs):
            now, pairs = pairs[:step], self.apart(pairs[step:])
            i, j = now.T
            now = now[enough(most_shared(i, j), size[i], size[j], percent)]
            while len(now) and not exact:  # one by one, leaving out pairs that are joined by now
                if do_overlap(*now[0]):
                    links += self.join(now[:1])
                    now = self.apart(now)
                else:
                    now = now[1:]
            links += self.join(now)
            pairs = self.apart(pairs)
        return links


def _met_links(percent: int, verify: bool):
    """Links that join the nodes of each row: likely ones, or those verified on whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.zeros((0, 2), np.int64)]
            for met in batch.column(0):
                group = _Meeting(met.values)
                found = group.verified_links(percent) if verify else group.join(group.likely_pairs(percent))
                links.append(np.array(found, np.int64).reshape(-1, 2))
            links = np.concatenate(links)
            yield pa.record_batch({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})

    return run


def _within_bound(percent: int):
    """Pairs whose points allow enough overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (_table(words.text_column(batch, name), "<u4") for name in ("one", "other")) if len(batch) else (np.zeros((0, 1), "<u4"),) * 2
            keep = enough(bound(one, other), one.sum(1, dtype=np.int64), other.sum(1, dtype=np.int64), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _verified(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(words.text_column(batch, "one"), words.text_column(batch, "other"), strict=True):
                one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(one, other), len(one) - 1)
                keep.append(bool(enough(int((one[at] == other).sum()), len(one), len(other), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``node, part`` after joining parts over the links ``(a, b)``; a part is its smallest node."""
    ends = labels.select(F.col("node").alias("a"), F.col("part").alias("pa")), labels.select(F.col("node").alias("b"), F.col("part").alias("pb"))
    edges = links.join(ends[0], "a").join(ends[1], "b").where("pa != pb").select("pa", "pb").distinct()
    edges = written(edges.union(edges.select("pb", "pa")), "part_links").toDF("x", "y")
    roots = edges.select(F.col("x").alias("n")).distinct().withColumn("l", F.col("n"))
    while True:
        near = edges.join(roots, edges["y"] == roots["n"]).groupBy("x").agg(F.min("l").alias("o"))
        stepped = roots.join(near, roots["n"] == near["x"]).select("n", F.least("l", "o").alias("l"))
        hop = stepped.select(F.col("n").alias("h"), F.col("l").alias("hl"))
        before = roots.select(F.col("n").alias("m"), F.col("l").alias("was"))
        moved = stepped.join(hop, stepped["l"] == hop["h"]).join(before, F.col("n") == F.col("m"))
        moved = written(moved.select("n", F.least("l", "hl").alias("l"), "was"), "part_labels")
        roots = moved.select("n", "l")
        if not moved.where("l != was").limit(1).count():
            break
    return written(labels.join(roots, labels["part"] == roots["n"], "left").select("node", F.coalesce("l", "part").alias("part")), "node_parts")


def near_duplicates(
    docs: DataFrame, percent: int = 75, shingle: int = 5, leaders: int = 2, most_counters: int = 1 << 28, id_col: str = "doc_id"
) -> DataFrame:
    """Per row of ``docs``: id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Words are runs of anything but ASCII white space, A-Z equal to a-z.  A text's set is its distinct
    runs of ``shingle`` words; a text with fewer words is one run; null and empty texts have none and
    link with nothing.  Two texts link when they share at least ``percent`` percent of their union.
    Rows with a null id take part under the smallest id they are linked with.  Shingles are compared
    by 52-bit hashes.  ``most_counters`` bounds the table of repeated keys that tasks receive.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    texts = written(slim.mapInArrow(_profile_rows(shingle), f"id {id_type}, node long, n_shingles long, counts binary, marks binary"), "document_shingles")
    expected = int(texts.agg(F.sum("n_shingles")).first()[0] or 0) * (100 - percent) // 100
    counters = sketch.counters_for(expected, most_counters)

    # Of texts with equal sets only one brings its shingles (or a few more, where ids share a slot).
    slot = F.pmod(F.xxhash64("id"), F.lit(_ID_SLOTS))
    placed_texts = slim.select("text", slot.alias("slot"))
    firsts = texts.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("id"))
    one_each = sketch.share_bits(firsts.select(slot.alias("slot")), _ID_SLOTS)

    def often(common, least: int):
        """Slots of keys that occur at least so often among the rarest of all texts."""
        counted = placed_texts.mapInArrow(_key_slots(shingle, percent, one_each, common, counters), "slot int, n int")
        return sketch.share_repeated(counted, counters, least)

    common = often(None, COMMON_FROM)
    repeated = often(common, 2)
    keyed = written(placed_texts.mapInArrow(_key_rows(shingle, percent, one_each, common, counters, repeated), "key long, node long"), "shared_shingles")

    met = written(_meetings(keyed), "meeting_nodes")
    nodes = texts.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("counts").alias("counts"), F.first("marks").alias("marks"))
    nodes = written(nodes.join(met.select("node").distinct(), "node"), "nodes_to_compare")

    def ends(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
        """Pairs with what ``values`` holds of both nodes."""
        one = values.select(F.col("node").alias("a"), F.col(name).alias("one"))
        other = values.select(F.col("node").alias("b"), F.col(name).alias("other"))
        return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other")

    def members(some: DataFrame) -> DataFrame:
        """``node, value``: the sets of these nodes; only their texts are read into sets."""
        wanted = sketch.share_bits(nodes.join(some.select("node").distinct(), "node").select(slot.alias("slot")), _ID_SLOTS)
        return placed_texts.mapInArrow(_set_rows(shingle, wanted), "node long, value binary")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs whose whole sets overlap enough."""
        pairs = written(pairs, "likely_links")
        sets = members(pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
        return written(ends(pairs, sets, "value").mapInArrow(_verified(percent), "a long, b long").distinct(), "links")

    parts = nodes.select("node", F.col("node").alias("part"))
    for turn in range(leaders):
        placed = met.join(parts, "node")
        leader = placed.groupBy("key").agg(F.min_by(F.struct("node", "part"), F.xxhash64("node", F.lit(turn))).alias("lead"))
        apart = placed.join(leader, "key").where("part != lead.part")
        likely = apart.groupBy(F.col("node").alias("a"), F.col("lead.node").alias("b")).agg(F.sum("keys").alias("keys"))
        best = likely.groupBy("a").agg(F.max_by("b", "keys").alias("b"))
        parts = _joined(parts, linked(ends(best, nodes, "counts").mapInArrow(_within_bound(percent), "a long, b long")))

    points = nodes.select("node", "counts", "marks")
    likely = _met_together(met.join(parts, "node"), "key", points).mapInArrow(_met_links(percent, False), "a long, b long").distinct()
    families = _joined(parts, written(likely, "likely_links")).withColumnRenamed("part", "family")
    families = written(parts.join(families, "node"), "families")
    several = families.groupBy("family").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    open_nodes = families.join(several, "family", "left_semi")
    sets = points.join(members(open_nodes), "node")
    links = _met_together(open_nodes, "family", sets).mapInArrow(_met_links(percent, True), "a long, b long").distinct()
    parts = _joined(parts, written(links, "links"))

    smallest = nodes.join(parts, "node").groupBy("part").agg(F.min("id").alias("component"))
    named = parts.join(smallest, "part").select("node", "component")
    alone = texts.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("own"))
    names = alone.join(named, "node", "left").select("node", F.coalesce("component", "own").alias("component"))
    return texts.join(names, "node", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _meetings(keyed: DataFrame) -> DataFrame:
    """``key, node, keys``: nodes that share keys, one key for all ``keys`` that the same nodes share."""
    groups = keyed.groupBy("key").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("rows"), F.sum(F.xxhash64("node").cast("decimal(20)")).alias("all")
    )
    alike = groups.where("low != high").groupBy("low", "high", "rows", "all").agg(F.min("key").alias("key"), F.count("*").alias("keys"))
    return keyed.join(alike.select("key", "keys"), "key").distinct()


def _met_together(placed: DataFrame, key: str, values: DataFrame) -> DataFrame:
    """``met``: per ``key`` with nodes of several parts a list of these, with what ``values`` holds of them.

    Very many nodes of one key are split into blocks, and each two blocks meet in one row.
    """
    size = F.ceil(F.count("*") / TOGETHER).cast("int")
    many = placed.groupBy(key).agg(F.min("part").alias("low"), F.max("part").alias("high"), size.alias("blocks"))
    rows = placed.select(key, "node", "part").join(many.where("low != high").select(key, "blocks"), key).join(values, "node")
    own = F.pmod(F.hash("node"), F.col("blocks"))
    rows = rows.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({"i": F.least("own", "with"), "j": F.greatest("own", "with")}).drop("own", "with")
    # Comparing takes long for few bytes, so the rows must not be gathered in fewer tasks.
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = rows.repartition(tasks, key, "i", "j").groupBy(key, "i", "j")
    listed = F.collect_list(F.struct("node", "part", *[c for c in values.columns if c != "node"]))
    return groups.agg(listed.alias("met")).where(F.size("met") > 1).select("met")


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of distinct five-word shingles and its component."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each component; a null id comes after all others.

    A row is known by its id and a hash of all its columns, so rows may share an id or have none.  Of
    rows that are equal throughout one is kept.  Texts without words are no copies of each other.
    """
    numbered = [f"_{i}" for i in range(len(docs.columns))]  # no column may be taken for the key
    of = dict(zip(docs.columns, numbered, strict=True))
    key = F.struct(F.col(of["doc_id"]).isNull().alias("unnamed"), F.col(of["doc_id"]).alias("id"), F.xxhash64(*numbered).alias("row"))
    keyed = docs.toDF(*numbered).withColumn("_row", key)
    found = near_duplicates(keyed.select("_row", F.col(of["text"]).alias("text")), id_col="_row").where("n_shingles > 0").groupBy("_row")
    found = found.agg(F.min("component_id").alias("first"), F.count("*").alias("rows")).where("first != _row OR rows > 1")
    found = written(found.select("_row", F.expr("first = _row").alias("kept")), "copies")
    once = keyed.join(found.where("kept").select("_row"), "_row", "left_semi").dropDuplicates(["_row"])
    return keyed.join(found.select("_row"), "_row", "left_anti").unionByName(once).select(*numbered).toDF(*docs.columns)
