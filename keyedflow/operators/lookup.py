"""Key lookups against keyed tables.

A single-key lookup is a filter on the key columns, which Catalyst pushes into the Parquet scan
(row groups whose statistics exclude the key are skipped).  Looking up a whole table of keys is a
join: ``left_semi`` to keep the matching rows, ``left`` to answer every asked key, with nulls
where the table has no row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(table: DataFrame, key: Mapping[str, object], columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``table`` whose key columns equal ``key`` (zero rows or one for a keyed
    table), projected to ``columns``."""
    cond = F.lit(True)
    for c, v in key.items():
        cond = cond & (F.col(c) == F.lit(v))
    out = table.where(cond)
    return out.select(*columns) if columns else out


def lookup_many(table: DataFrame, keys: DataFrame, key_cols: Sequence[str], columns: Sequence[str] = (), keep_missing: bool = True) -> DataFrame:
    """For every distinct key of ``keys``, the ``columns`` of ``table`` (null when the key is
    absent and ``keep_missing``; otherwise only keys found)."""
    asked = keys.select(*key_cols).distinct()
    found = table.select(*key_cols, *columns)
    return asked.join(found, list(key_cols), "left" if keep_missing else "left_semi" if not columns else "inner")
