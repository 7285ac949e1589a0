"""Comparing result rows from Spark and DuckDB independent of order and value types."""

import datetime as dt
import decimal
import math


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool | int | str):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v
        return ("ts", round(v.timestamp() * 1e6))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, list | tuple):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    return v


def rows_equal(spark_rows, spark_cols, other_rows, other_cols):
    """(equal, message): the two row sets, matched by column name, as multisets."""
    if not set(spark_cols) <= set(other_cols):
        return False, f"columns {spark_cols} vs {other_cols}"
    idx = [other_cols.index(c) for c in spark_cols]
    a = sorted((tuple(canon(x) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(canon(r[i]) for i in idx) for r in other_rows), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(map(repr, a)), set(map(repr, b))
    return False, f"{len(a)} vs {len(b)} rows; only spark {sorted(sa - sb)[:2]}; only other {sorted(sb - sa)[:2]}"
