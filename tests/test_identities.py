"""Golden records and merge candidates against a union-find over all documents."""

from collections import Counter, defaultdict

import pytest

from keyedflow.plans import contacts


def groups(nodes, carriers):
    """The smallest node of each node's group, where the nodes of one value belong together."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in carriers:
        for m in members[1:]:
            a, b = sorted((find(members[0]), find(m)))
            parent[b] = a
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    """Documents by key, and the documents that carry each value."""
    folder = f"{data_root}/{request.param}"
    docs = {r.doc_key: r for r in contacts.contact_doc_latest(spark, folder).collect()}
    carriers = defaultdict(list)
    for r in contacts.contact_values(contacts.contact_fields(contacts.read_contact_docs(spark, folder))).distinct().collect():
        carriers[r.kind, r.value].append(r.doc_key)
    return folder, docs, carriers


def test_golden_records(spark, tables):
    folder, docs, carriers = tables
    kept = {v: d for v, d in carriers.items() if len(d) <= 5}
    identity = groups(docs, kept.values())
    members, values = defaultdict(list), defaultdict(set)
    for d, i in identity.items():
        members[i].append(docs[d])
    for (kind, value), d in kept.items():
        values[identity[d[0]], kind].add(value)
    want = {}
    for i, rows in members.items():
        newest = sorted((r for r in rows if r.full_name is not None), key=lambda r: r.doc_key)
        name = max(newest, key=lambda r: r.updated_at).full_name if newest else None
        want[i] = (len(rows), name, sorted(values[i, "email"]), sorted(values[i, "phone"]), max(r.updated_at for r in rows))
    got = {r.identity_id: tuple(r)[1:] for r in contacts.contact_golden_records(spark, folder).collect()}
    assert got == want
    assert sum(v[0] for v in got.values()) == len(docs)


def test_merge_candidates(spark, tables):
    folder, docs, carriers = tables
    cluster = groups(docs, carriers.values())
    shared = {v: d for v, d in carriers.items() if len(d) > 1}
    sizes = defaultdict(Counter)
    for d in shared.values():
        sizes[cluster[d[0]]][len(d)] += 1
    want = set()
    for (kind, value), d in shared.items():
        rank = 1 + sum(n for size, n in sizes[cluster[d[0]]].items() if size < len(d))
        want |= {(cluster[d[0]], k, kind, value, len(d), rank) for k in d}
    rows = [tuple(r) for r in contacts.contact_identity_merge_candidates(spark, folder).collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_placeholders_link_nothing(spark):
    rows = [(f"d{i}", None if i else "Ann", "x@nomail.invalid:2020", None, i) for i in range(6)]  # made-up addresses
    rows += [("e1", "Bo", "bo@a.test:1", "home:1:55", 1), ("e2", "Bob", None, "work:1:55,home:1:77", 3), ("e3", None, "b@b.test", "x:1:77", 2)]
    docs = spark.createDataFrame(rows, "doc_key string, full_name string, email_hist string, phn_hist string, t long").selectExpr("*", "timestamp_seconds(t) updated_at")
    found = {r.identity_id: r for r in contacts.golden_records(docs).collect()}
    assert len(found) == 7 and found["d0"].emails == [] and found["d0"].full_name == "Ann"
    assert (found["e1"].doc_count, found["e1"].full_name, found["e1"].emails, found["e1"].phones) == (3, "Bob", ["b@b.test", "bo@a.test"], ["1:55", "1:77"])


def test_crosswalk(spark, tables):
    folder, docs, carriers = tables
    versions = contacts.read_contact_docs(spark, folder)
    old_docs = versions.where("updated_at < timestamp'2026-02-08 00:00:00'")
    old_carriers = defaultdict(list)
    for r in contacts.contact_values(contacts.contact_fields(old_docs)).distinct().collect():
        old_carriers[r.kind, r.value].append(r.doc_key)
    old_keys = {r.doc_key for r in old_docs.select("doc_key").collect()}
    old = groups(old_keys, [d for d in old_carriers.values() if len(d) <= 5])
    new = groups(docs, [d for d in carriers.values() if len(d) <= 5])
    pairs = Counter((old[k], new[k]) for k in old_keys)
    parts, sources = Counter(o for o, _ in pairs), Counter(n for _, n in pairs)

    def change(o, n):
        return "split" if parts[o] > 1 else "merged" if sources[n] > 1 else "renamed" if o != n else "kept"

    got = sorted(tuple(r) for r in contacts.contact_identity_crosswalk(spark, folder).collect())
    assert got == sorted((o, n, c, change(o, n)) for (o, n), c in pairs.items())
    assert sum(r[2] for r in got) == len(old_keys)


def test_values_of_a_document_come_once(spark):
    rows = [("d", "a@x.test:1,:2,a@x.test:3,b@x.test", "home:1:55,work:1:55,fax:1::x,home:44:55")]  # made-up addresses and numbers
    docs = spark.createDataFrame(rows, "doc_key string, email_hist string, phn_hist string").selectExpr("*", "timestamp_seconds(1) updated_at")
    found = sorted(tuple(r) for r in contacts.contact_values(contacts.contact_fields(docs)).collect())
    assert found == [("d", "email", "a@x.test"), ("d", "email", "b@x.test"), ("d", "phone", "1:55"), ("d", "phone", "44:55")]
