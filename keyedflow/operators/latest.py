"""Last write wins: what a keyed table holds after repeated writes.

``latest_by_key`` reduces rows to one per key with an aggregate of ``max(struct(order...,
rest...))``.  An aggregate is combined on the map side before the shuffle, so a hot key (one
first name in a tenth of all messages, say) reaches the reducer as one row per map task instead
of all its rows; a window partitioned by key would send every row of the hot key to one task.
Ties on the ordering columns are broken by the remaining columns, so the result does not
depend on row order, partitioning or batch boundaries.  The whole winning row is kept, nulls
included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType | T.VariantType):
        return False
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``: the row greatest by ``order_by`` (then by the other
    orderable columns).  Columns keep their order and names."""
    keys = list(keys)
    order_by = [c for c in order_by if c not in keys]
    types = {f.name: f.dataType for f in df.schema.fields}
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    tie = [c for c in rest if _orderable(types[c])]
    loose = [c for c in rest if c not in tie]
    packed = F.struct(*[F.col(c) for c in order_by + tie + loose])
    win = "__latest"
    reduced = df.groupBy(*keys).agg(F.max(packed).alias(win))
    return reduced.select(*[F.col(c) if c in keys else F.col(f"{win}.{c}").alias(c) for c in df.columns])


def distinct_records(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Drop redelivered copies: rows equal in ``ids`` count once."""
    return df.dropDuplicates(list(ids))
