"""Packed-history splitting and search-field extraction."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyedflow.functions.history import extract_emails, extract_phones, routed_specs, search_fields, split_history

# Made-up contact histories for the test, malformed entries included on purpose.
EMAIL_CASES = [
    ("a@x.test:2019,b@x.test:2020", ["a@x.test", "b@x.test"], False),
    ("a@x.test", ["a@x.test"], False),
    ("a@x.test:1, a@x.test:2", ["a@x.test", " a@x.test"], False),
    (":2019", [""], False),
    ("a@x.test:1,,b@x.test:2", ["a@x.test", "", "b@x.test"], False),
    ("a@x.test:1,,", ["a@x.test"], False),
    ("", [""], False),
    (",", [], False),
    ("a@x.test:1,:,b@x.test:2", ["a@x.test"], True),
    (None, [], False),
]

PHONE_CASES = [
    ("home:1:5550100,work:44:5550101", ["1", "44"], ["5550100", "5550101"], False),
    ("home::5550100", [""], ["5550100"], False),
    ("home:1::x", ["1"], [""], False),
    ("home:1:", [], [], True),
    ("home:1:5550100,bad,work:44:5550101", ["1"], ["5550100"], True),
    ("home:1:5550100,,work:44:5550101", ["1"], ["5550100"], True),
    ("", [], [], True),
    (None, [], [], False),
]


def java_split(s: str, sep: str) -> list[str]:
    """Java's one-argument String.split on a literal separator."""
    if s == "":
        return [""]
    pieces = s.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def model(hist, min_parts, positions):
    """Python model: values per position before the first malformed entry, and the flag."""
    if hist is None:
        return [[] for _ in positions], False
    out = [[] for _ in positions]
    for entry in java_split(hist, ","):
        parts = java_split(entry, ":")
        if len(parts) < min_parts:
            return out, True
        for i, p in enumerate(positions):
            out[i].append(parts[p])
    return out, False


def test_email_golden_cases(spark):
    df = spark.createDataFrame([(str(i), h) for i, (h, _, _) in enumerate(EMAIL_CASES)], "doc_key string, email_hist string")
    got = {r.doc_key: (r.email_addr, r.email_truncated) for r in extract_emails(df).collect()}
    for i, (_, addrs, cut) in enumerate(EMAIL_CASES):
        assert got[str(i)] == (addrs, cut), EMAIL_CASES[i]


def test_phone_golden_cases(spark):
    df = spark.createDataFrame([(str(i), h) for i, (h, _, _, _) in enumerate(PHONE_CASES)], "doc_key string, phn_hist string")
    got = {r.doc_key: (r.phn_country_cd, r.phn_num, r.phone_truncated) for r in extract_phones(df).collect()}
    for i, (_, cc, num, cut) in enumerate(PHONE_CASES):
        assert got[str(i)] == (cc, num, cut), PHONE_CASES[i]


history_text = st.lists(st.sampled_from(["a", "b@x", "", ":", "::", "1", " ", "é", "home", "44", "555"]), max_size=8).map(
    lambda xs: "".join(x + sep for x, sep in zip(xs, [",", ":", ",", ",", ":", ",", ":", ","]))
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), history_text, st.text(alphabet=",:ab ", max_size=12)), min_size=1, max_size=30))
def test_extraction_matches_model(spark, hists):
    df = spark.createDataFrame([(str(i), h, h) for i, h in enumerate(hists)], "doc_key string, email_hist string, phn_hist string")
    rows = {r.doc_key: r for r in search_fields(df, "doc_key").collect()}
    for i, h in enumerate(hists):
        (emails,), ecut = model(h, 1, [0])
        (cc, num), pcut = model(h, 3, [1, 2])
        r = rows[str(i)]
        assert (r.email_addr, r.email_truncated) == (emails, ecut), h
        assert (r.phn_country_cd, r.phn_num, r.phone_truncated) == (cc, num, pcut), h
        assert len(r.phn_country_cd) == len(r.phn_num)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=",:x", max_size=10), min_size=1, max_size=20))
def test_split_matches_java_semantics(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    got = [r.p for r in df.select(split_history("h").alias("p")).collect()]
    assert got == [[java_split(e, ":") for e in java_split(t, ",")] for t in texts]


def test_routing_is_case_sensitive(spark):
    upper = spark.createDataFrame([("k", "a@x:1", "h:1:2")], "doc_key string, EMAIL_HIST string, phn_hist string")
    assert [s.column for s in routed_specs(upper)] == ["phn_hist"]
    row = search_fields(upper, "doc_key").first()
    assert (row.email_addr, row.phn_num) == ([], ["2"])


def test_extraction_runs_without_python_or_exchange(spark):
    df = spark.createDataFrame([("k", "a:1", "h:1:2")], "doc_key string, email_hist string, phn_hist string")
    plan = search_fields(df, "doc_key")._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)
    assert "Exchange" not in plan


@pytest.mark.parametrize("sep", [",", "|"])
def test_split_other_separators(spark, sep):
    df = spark.createDataFrame([(f"a{sep}b{sep}{sep}",)], "h string")
    assert df.select(split_history("h", entry_sep=sep).alias("p")).first().p == [["a"], ["b"]]
