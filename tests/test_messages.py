"""Person payload parsing, JSON validity, reject reasons and message encoding."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyedflow.functions.messages import (
    PERSON_SCHEMA,
    json_is_valid,
    parse_json,
    person_messages,
    reject_reason,
)
from keyedflow.functions.timeutil import format_timestamp

# Made-up payloads for the test; several are deliberately broken JSON.
PARSE_CASES = [
    ('{"firstname":"Ada1","lastname":"Lane","birthdate":"2020/01/02 03:04:05"}', ("Ada1", "Lane", "2020/01/02 03:04:05")),
    ('{"firstname":"Ada2"}', ("Ada2", None, None)),
    ('{"firstname":"Ada3","lastname":"Lane","x":1}', ("Ada3", "Lane", None)),
    ('{"firstname":7,"lastname":true,"birthdate":{"y":1}}', ("7", "true", '{"y":1}')),
    ('{"FirstName":"Ada5","lastname":"Lane"}', (None, "Lane", None)),
    ("not json", (None, None, None)),
    ('{"firstname":"Ada7",', (None, None, None)),
    ('[{"firstname":"Ada8"}]', (None, None, None)),
    ("{}", (None, None, None)),
    ("", (None, None, None)),
    (None, (None, None, None)),
    ('{"firstname":"Ada9"} trailing', (None, None, None)),
    ('{"firstname":" Zo\\u00eb ","lastname":null}', (" Zoë ", None, None)),
    ('{\n  "firstname": "Pretty"\n}', ("Pretty", None, None)),
]


def python_reason(text):
    """Expected reason, from Python's strict JSON parser."""
    if text is None:
        return "null_value"
    try:
        doc = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "invalid_json"
    if not isinstance(doc, dict):
        return "not_object"
    return "no_firstname" if doc.get("firstname") is None else None


def test_parse_golden_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(PARSE_CASES)], "i int, v string")
    got = {r.i: (r.p.firstname, r.p.lastname, r.p.birthdate) if r.p else (None, None, None)
           for r in df.select("i", parse_json("v", PERSON_SCHEMA).alias("p")).collect()}
    for i, (v, want) in enumerate(PARSE_CASES):
        assert got[i] == want, v


# Deliberately malformed or unusual JSON texts, made up for the test.
ODD_TEXTS = [
    '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', "1],[2", "['a']", "{'a':1}", ' {"a":1} \n',
    '{"a":"x\ty"}', "[1]", '"x"', "1e400", '{"a":"a","a":"b"}', "null", " null ", "NaN", '{"a":NaN}', "-", "01",
    '{"a":01}', '{"a":1,}', "[1,]", "", "  ", "﻿{}", '{"a":"\\x"}', '{"a":"\\u12"}', "true", "tru",
    '{"a":1}//c', "1 2", '"a" "b"', "{}", '{"firstname":null}', '{"firstname":"x"}',
]


def test_validity_matches_strict_parser_on_odd_texts(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS] + [(None,)], "t string")
    rows = df.select("t", reject_reason(F.col("t"), F.col("t")).alias("r"), parse_json("t").alias("p")).collect()
    for r in rows:
        want = python_reason(r.t)
        if want is None:
            assert r.p is not None and r.p.firstname is not None, r.t
        else:
            assert r.r == want, r.t


json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.sampled_from(["firstname", "lastname", "x"]), inner, max_size=3),
    max_leaves=6,
)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(json_values.map(json.dumps), st.text(alphabet='{}[]":, tfnul0123ae', max_size=12)), min_size=1, max_size=40))
def test_validity_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(json_is_valid("t").alias("v")).collect()]
    assert got == [python_reason(t) != "invalid_json" for t in texts]


def test_publish_round_trip(spark):
    # Made-up people for the test, including a null last name, a null birth time and text
    # that needs JSON escaping.
    rows = [
        (1, "Ada", "Lane", "2020-01-02 03:04:05.999999"),
        (2, ' Bo"b\\', None, None),
        (3, "Zoë\n", "Ł", "1999-12-31 23:59:59"),
    ]
    persons = spark.createDataFrame(rows, "person_id long, firstname string, lastname string, born_at string").withColumn(
        "born_at", F.col("born_at").cast("timestamp")
    )
    msgs = {r.key: r.value for r in person_messages(persons).collect()}
    assert msgs["person-1"] == '{"firstname":"Ada","lastname":"Lane","birthdate":"2020/01/02 03:04:05"}'
    assert msgs["person-2"] == '{"firstname":" Bo\\"b\\\\"}'
    assert json.loads(msgs["person-3"]) == {"firstname": "Zoë\n", "lastname": "Ł", "birthdate": "1999/12/31 23:59:59"}
    assert "Ł" in msgs["person-3"]
    back = spark.createDataFrame(list(msgs.items()), "key string, value string").select("key", parse_json("value").alias("p"))
    assert {r.key: r.p.firstname for r in back.collect()} == {"person-1": "Ada", "person-2": ' Bo"b\\', "person-3": "Zoë\n"}


def test_format_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("2020-01-02 03:04:05.7",)], "t string").select(F.col("t").cast("timestamp").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = df.select(format_timestamp("ts").alias("f")).first().f
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == df.select(format_timestamp("ts").alias("f")).first().f == "2020/01/02 03:04:05"
