"""Packed contact histories as search fields.

A history column holds a collection of records in one string: entries separated by ``,`` and
the parts of an entry by ``:`` (for example ``a@x.test:2019,b@x.test:2020`` or
``home:1:5550100``).  Splitting follows the rules of Java's one-argument ``String.split``:

* trailing empty pieces are dropped, at both levels (``"a,,"`` gives one entry, ``","`` none);
* an empty string gives a single empty piece (``""`` gives ``[""]``), but a string made only of
  separators gives nothing (``"::"`` has no parts);
* nothing is trimmed, case-folded or de-duplicated, and order is kept.

Extraction keeps the entries before the first malformed one and never fails a row: an e-mail
entry is malformed when it has no parts, a phone entry when it has fewer than three.  A phone
entry contributes its country code and number together or not at all, so both arrays always
have the same length.  A null history gives empty arrays.

Everything is a higher-order array expression evaluated in the JVM; no Python runs per row.
Each stage (split, cut position, kept entries) is its own projected column, so Catalyst keeps
them as separate projections and every stage runs once per row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRY_SEP = ","
PART_SEP = ":"

# Source column names, output field names and part positions of the two history presets.
EMAIL_HIST = "email_hist"
PHONE_HIST = "phn_hist"
EMAIL_ADDR = "email_addr"
PHONE_COUNTRY_CD = "phn_country_cd"
PHONE_NUM = "phn_num"


@dataclass(frozen=True)
class HistorySpec:
    """How one packed history column becomes search fields.

    ``outputs`` maps an output field name to the part position it takes; ``min_parts`` is the
    number of parts an entry needs to be well formed (one more than the largest position).
    """

    column: str
    outputs: dict[str, int] = field(default_factory=dict)
    truncated_flag: str | None = None
    entry_sep: str = ENTRY_SEP
    part_sep: str = PART_SEP

    @property
    def min_parts(self) -> int:
        return max(self.outputs.values()) + 1 if self.outputs else 1


EMAIL_SPEC = HistorySpec(EMAIL_HIST, {EMAIL_ADDR: 0}, "email_truncated")
PHONE_SPEC = HistorySpec(PHONE_HIST, {PHONE_COUNTRY_CD: 1, PHONE_NUM: 2}, "phone_truncated")
CONTACT_SPECS = (EMAIL_SPEC, PHONE_SPEC)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text: Column | str, sep: str) -> Column:
    """Split like Java's one-argument ``split`` on a literal separator (see module doc)."""
    t = _col(text)
    literal = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(t, F.lit(sep))
    else:
        stripped = F.regexp_replace(t, f"(?:{literal})+$", "")
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, literal, -1))
    )


def split_history(text: Column | str, entry_sep: str = ENTRY_SEP, part_sep: str = PART_SEP) -> Column:
    """``array<array<string>>``: the entries of a packed history, each as its parts."""
    return F.transform(java_split(text, entry_sep), lambda e: java_split(e, part_sep))


def first_bad_position(parts: Column, min_parts: int) -> Column:
    """1-based position of the first entry with fewer than ``min_parts`` parts, 0 if none."""
    return F.array_position(F.transform(parts, lambda p: F.size(p) < F.lit(min_parts)), True)


def valid_prefix(parts: Column, min_parts: int) -> Column:
    """Entries before the first malformed one (take-while, not filter)."""
    bad = first_bad_position(parts, min_parts)
    return F.when(bad == 0, parts).otherwise(F.slice(parts, F.lit(1), bad - F.lit(1)))


def _part(position: int):
    """Element function taking part ``position`` of an entry (one-argument lambda, so
    ``transform`` does not pass the element index)."""
    return lambda p: F.get(p, position)


def extract(df: DataFrame, spec: HistorySpec, keep_parts: bool = False) -> DataFrame:
    """Add the spec's output arrays (and truncation flag) to ``df``.

    The history is split once into a helper column and reused by every output, so the split
    runs a single time per row.
    """
    tmp, bad, kept = f"__parts_{spec.column}", f"__bad_{spec.column}", f"__kept_{spec.column}"
    out = df.withColumn(tmp, split_history(spec.column, spec.entry_sep, spec.part_sep))
    out = out.withColumn(bad, first_bad_position(F.col(tmp), spec.min_parts))
    prefix = F.when(F.col(bad) == 0, F.col(tmp)).otherwise(F.slice(F.col(tmp), F.lit(1), F.col(bad) - F.lit(1)))
    out = out.withColumn(kept, F.coalesce(prefix, F.array().cast("array<array<string>>")))
    cols = {name: F.transform(F.col(kept), _part(pos)) for name, pos in spec.outputs.items()}
    if spec.truncated_flag:
        cols[spec.truncated_flag] = F.coalesce(F.col(bad) > 0, F.lit(False))
    out = out.withColumns(cols).drop(bad, kept)
    return out if keep_parts else out.drop(tmp)


def extract_emails(df: DataFrame, column: str = EMAIL_HIST) -> DataFrame:
    """Add ``email_addr`` (part 0 of each entry) and ``email_truncated``."""
    return extract(df, HistorySpec(column, {EMAIL_ADDR: 0}, "email_truncated"))


def extract_phones(df: DataFrame, column: str = PHONE_HIST) -> DataFrame:
    """Add ``phn_country_cd`` (part 1), ``phn_num`` (part 2) and ``phone_truncated``."""
    return extract(df, HistorySpec(column, {PHONE_COUNTRY_CD: 1, PHONE_NUM: 2}, "phone_truncated"))


def routed_specs(df: DataFrame, specs=CONTACT_SPECS) -> list[HistorySpec]:
    """The specs whose source column exists under exactly that name (case-sensitive).

    Spark resolves column names without regard to case, so the match is made on the Python
    side while the plan is built.
    """
    names = set(df.columns)
    return [s for s in specs if s.column in names]


def search_fields(df: DataFrame, key: str, specs=CONTACT_SPECS) -> DataFrame:
    """One row per key with every routed spec's output arrays and truncation flags.

    Outputs of a spec whose column is absent are empty arrays, so the schema is fixed.
    """
    present = routed_specs(df, specs)
    out = df
    for spec in present:
        out = extract(out, spec)
    missing = {}
    for spec in specs:
        if spec not in present:
            for name in spec.outputs:
                missing[name] = F.array().cast("array<string>")
            if spec.truncated_flag:
                missing[spec.truncated_flag] = F.lit(False)
    if missing:
        out = out.withColumns(missing)
    cols = [key]
    for spec in specs:
        cols += list(spec.outputs)
    cols += [s.truncated_flag for s in specs if s.truncated_flag]
    return out.select(*cols)


def route_fields(df: DataFrame, key: str, specs=CONTACT_SPECS) -> DataFrame:
    """``key, field, packed``: the routed history columns of each row stacked into one long
    table (null values kept).  Columns are matched by exact name."""
    names = [s.column for s in routed_specs(df, specs)]
    return df.unpivot([key], names, "field", "packed")


def field_table(fields: DataFrame, key: str, arrays) -> DataFrame:
    """``key, field, pos, value``: every element of the named array columns filed under its
    field name and 0-based position, empty strings included."""
    stacked = fields.select(
        key, F.explode(F.array(*[F.struct(F.lit(a).alias("field"), F.col(a).alias("vals")) for a in arrays])).alias("f")
    )
    # posexplode_outer plus a null filter keeps the optimizer from re-evaluating the arrays in
    # an inferred size filter.
    return (
        stacked.select(key, F.col("f.field").alias("field"), F.posexplode_outer("f.vals").alias("pos", "value"))
        .where(F.col("pos").isNotNull())
        .withColumn("pos", F.col("pos").cast("int"))
    )
