"""Message payloads: decoding the topic envelope, parsing person JSON, encoding messages.

The person payload is a JSON object with text fields ``firstname``, ``lastname`` and
``birthdate``.  Parsing uses ``from_json`` against that fixed schema in permissive mode:

* names match case-sensitively; extra fields are ignored;
* a string gives its text with escapes decoded; a number, boolean, object or array gives its
  JSON text; a missing or JSON-null field gives null;
* invalid or truncated JSON, a non-object root, an empty string or a null value give nulls.

Nothing here filters rows: bad payloads flow on as nulls and the caller decides where they go.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.timeutil import format_timestamp

PERSON_TOPIC = "crm.person.v1"

# The person payload: three text fields, in the order producers write them.
PERSON_SCHEMA = T.StructType(
    [
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("birthdate", T.StringType()),
    ]
)

# The envelope a message source delivers for every record.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_ID = ("topic", "partition", "offset")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(df: DataFrame, keep: Sequence[str] = (), name: str = "value") -> DataFrame:
    """The payload as UTF-8 text; the key and the rest of the envelope are dropped
    except the columns in ``keep`` (for example ordering columns for an upsert)."""
    return df.select(*keep, F.col("value").cast("string").alias(name))


# Parser options that accept only standard JSON (RFC 8259): no single quotes, comments,
# NaN/Infinity, leading zeros, unquoted names or control characters, or arbitrary escapes.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

_JSON_WS = "[ \t\n\r]*"


def json_is_complete(text: Column | str) -> Column:
    """True when the text holds exactly one JSON value and nothing after it.

    Wrapping the text as the only element of an array, and then as the first of two, only
    gives arrays of one and two elements when nothing follows the value: trailing text, a
    second value or a stray bracket all change the count or break the array."""
    t = _col(text)
    one = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]")))
    return (one == 1) & (two == 2)


def json_is_valid(text: Column | str) -> Column:
    """True when the text is one valid JSON value (RFC 8259); null text gives null.

    The value is parsed strictly as the member of a one-field object, so any JSON type is
    accepted, and :func:`json_is_complete` rejects anything after it."""
    t = _col(text)
    wrapped = F.from_json(F.concat(F.lit('{"x":'), t, F.lit("}")), "x string", STRICT_JSON_OPTIONS)
    is_null_literal = t.rlike(f"^{_JSON_WS}null{_JSON_WS}$")
    ok = json_is_complete(t) & wrapped.isNotNull() & (wrapped["x"].isNotNull() | is_null_literal)
    return F.when(t.isNotNull(), F.coalesce(ok, F.lit(False)))


def json_root_is_object(text: Column | str) -> Column:
    """True when the first non-blank character is ``{`` (meaningful for valid JSON)."""
    return _col(text).rlike(f"^{_JSON_WS}\\{{")


def parse_json(text: Column | str, schema: T.StructType = PERSON_SCHEMA) -> Column:
    """Struct parsed from JSON text against a fixed schema; never fails the row.

    The strict parser gives null fields for malformed text, and :func:`json_is_complete`
    turns away text with anything after the value, so truncated text or text with trailing
    characters never yields partial fields."""
    t = _col(text)
    return F.when(json_is_complete(t), F.from_json(t, schema, STRICT_JSON_OPTIONS))


def reject_reason(value: Column | str, text: Column | str, key_field: str = "firstname") -> Column:
    """Why a record gives no keyed row: ``null_value``, ``invalid_json``, ``not_object`` or
    ``no_<key_field>`` (the first that applies)."""
    t = _col(text)
    return (
        F.when(_col(value).isNull(), F.lit("null_value"))
        .when(~json_is_valid(t), F.lit("invalid_json"))
        .when(~json_root_is_object(t), F.lit("not_object"))
        .otherwise(F.lit(f"no_{key_field}"))
    )


def flatten(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """The fields of a struct column as top-level columns, followed by the columns in ``keep``."""
    return df.select(f"{col}.*", *keep)


def encode_messages(
    df: DataFrame,
    key_prefix: str,
    id_col: str,
    fields: Sequence[str | Column],
    topic: str | None = None,
    carry: Sequence[str | Column] = (),
) -> DataFrame:
    """Keyed compact JSON messages: key ``key_prefix + id`` and a JSON object of ``fields`` in
    order.  Null fields are left out of the object; strings are written as stored, with
    standard JSON escaping and non-ASCII characters as UTF-8.  ``carry`` columns are kept
    beside the message (for example to build an envelope)."""
    cols = [F.concat(F.lit(key_prefix), F.col(id_col).cast("string")).alias("key"),
            F.to_json(F.struct(*fields)).alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    return df.select(*cols, *carry)


def person_messages(persons: DataFrame, topic: str = PERSON_TOPIC) -> DataFrame:
    """Person rows as topic messages: key ``person-<person_id>``, value with firstname,
    lastname and the birth time as UTC ``yyyy/MM/dd HH:mm:ss`` (fraction dropped)."""
    return encode_messages(
        persons,
        "person-",
        "person_id",
        [F.col("firstname"), F.col("lastname"), format_timestamp("born_at").alias("birthdate")],
        topic,
    )
