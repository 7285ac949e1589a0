"""Quality rules kept as a ledger: every rule is evaluated once and leaves one bit per document.

The ledger holds the measurements and a bitmask of failed rules.  Policies are versioned masks:
changing which rules count needs no second look at the texts, and the effect of each rule is an
aggregate over the bits.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tables import read_table

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"

#: Rules in the order of their bits, each true for a document that fails it.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 5 * word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "shouting": "100 * n_upper > 30 * word_chars",
    "long_words": "word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named version of which rules reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_words"))
STANDARD = Policy("2", tuple(RULES))


def _removed(text: Column, characters: str) -> Column:
    """How many of the characters the text holds."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first occurrence included.

    Windows are sorted by their 64-bit hash, then position; neighbours with equal hashes are
    compared by their words.
    """
    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )
    return F.when(F.size(words) >= 3, F.sort_array(hashed)).otherwise(F.array().cast("array<struct<hash: bigint, at: int>>"))


def _is_repeat(sorted_windows: Column, words: Column) -> Column:
    """Positions, in order, of the windows that have an equal neighbour."""

    def same(one: Column, other: Column) -> Column:
        equal = one["hash"] == other["hash"]
        for step in range(3):
            equal = equal & (F.get(words, one["at"] + step) == F.get(words, other["at"] + step))
        return F.coalesce(equal, F.lit(False))

    kept = F.filter(sorted_windows, lambda x, i: same(x, F.get(sorted_windows, i + 1)) | same(x, F.get(sorted_windows, i - 1)))
    return F.sort_array(F.transform(kept, lambda x: x["at"]))


def _covered_words(starts: Column) -> Column:
    """Words in the three-word windows that begin at the sorted positions."""
    steps = F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: id, the measurements and ``failures``, a bit for each failed rule.

    Words are runs of anything but ASCII white space; a null text is measured as an empty one and
    fails ``too_few_words``.  Rows that share an id are measured one by one.
    """
    text = F.col("text")
    measured = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0))
        .withColumn("lines", F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, _SPACE, "")) > 0))
        .withColumn("windows", _repeat_words(F.col("words")))
        .withColumn("repeats", _is_repeat(F.col("windows"), F.col("words")))
        .select(
            "id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate(text, _SPACE, "")).cast("long").alias("word_chars"),
            _removed(text, _SYMBOLS).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _covered_words(F.col("repeats")).alias("n_repeat_words"),
            F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
        )
    )
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long")).withColumnRenamed("id", id_col)


def passes(policy: Policy) -> Column:
    """Whether a ledger row has no failure that the policy counts."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects."""
    bits = {rule: Policy(rule, (rule,)).mask for rule in policy.rules}
    counted = F.col("failures").bitwiseAND(F.lit(policy.mask))
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(counted.bitwiseAND(F.lit(bit)) != 0).alias("failed"),
            F.count_if(counted == bit).alias("rejected_alone"),
        )
        for rule, bit in bits.items()
    ]
    return ledger.agg(F.array(*counts).alias("rules")).select(F.lit(policy.version).alias("policy"), F.inline("rules"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document and whether the base and the standard policy keep it."""
    ledger = rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(BASE)).alias("base_failed"),
        (passes(BASE) & passes(STANDARD)).alias("kept"),
        "n_lines",
        "n_upper",
        "failures",
    )
