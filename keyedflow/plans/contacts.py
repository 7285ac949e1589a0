"""Contact documents: current versions, search fields, lookups and identity clusters.

``contact_docs`` is a log of document versions (``doc_key, full_name, email_hist, phn_hist,
updated_at``).  The current version of a document is its row with the greatest ``updated_at``.
Search fields come from :mod:`keyedflow.functions.history`.  None of these jobs shuffles rows
by value without first reducing them, so placeholder values shared by many documents (a dummy
address, a zero phone number) do not overload one task.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.history import (
    CONTACT_SPECS,
    EMAIL_ADDR,
    EMAIL_SPEC,
    PHONE_COUNTRY_CD,
    PHONE_NUM,
    extract,
    field_table,
    first_bad_position,
    route_fields,
    routed_specs,
    search_fields,
    split_history,
)
from keyedflow.functions.timeutil import MICROS_PER_DAY, floor_div
from keyedflow.operators.graph import connected_components
from keyedflow.operators.latest import latest_by_key
from keyedflow.operators.sequence import neighbour
from keyedflow.operators.stats import approx_distinct
from keyedflow.sources.tables import write_sorted
from keyedflow.workspace import new_work_dir, table_path

KEY = "doc_key"
VERSION = "updated_at"
FIELD_ARRAYS = (EMAIL_ADDR, PHONE_COUNTRY_CD, PHONE_NUM)


def read_contact_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "contact_docs"))


def current_docs(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current version of every document, nulls included.  ``columns`` limits the
    columns carried through the reduction (and so read from storage); copies are equal, so
    the choice does not change which version wins."""
    if columns is not None:
        docs = docs.select(KEY, VERSION, *[c for c in columns if c not in (KEY, VERSION)])
    return latest_by_key(docs, [KEY], [VERSION])


def contact_fields(docs: DataFrame, histories: tuple[str, ...] = ("email_hist", "phn_hist")) -> DataFrame:
    """Search fields of the current version of every document, reading only the history
    columns named (the outputs of the others are empty)."""
    present = [c for c in histories if c in docs.columns]
    return search_fields(current_docs(docs, present), KEY)


def _explode(col: str):
    # explode_outer keeps the optimizer from inferring a size filter, which would evaluate
    # the extraction a second time; empty arrays then give one null that is filtered out.
    return F.explode_outer(col)


def email_values(fields: DataFrame) -> DataFrame:
    """``doc_key, email``: one row per element of ``email_addr`` (repeats kept)."""
    return fields.select(KEY, _explode(EMAIL_ADDR).alias("email")).where(F.col("email").isNotNull())


def phone_values(fields: DataFrame) -> DataFrame:
    """``doc_key, country_cd, phone_num``: the two phone arrays paired by position."""
    pairs = F.arrays_zip(F.col(PHONE_COUNTRY_CD).alias("c"), F.col(PHONE_NUM).alias("n"))
    return fields.select(KEY, _explode(pairs).alias("p")).where(F.col("p").isNotNull()).select(
        KEY, F.col("p.c").alias("country_cd"), F.col("p.n").alias("phone_num")
    )


def contact_values(fields: DataFrame) -> DataFrame:
    """``doc_key, kind, value``: the non-empty addresses and numbers of each row as comparable values, each once.
    A phone value is ``country_cd:number``; neither part can hold a colon.

    Repeats go within the row, so that no task has to remember all the values it meets."""

    def each(kind: str, values: Column) -> Column:
        return F.transform(F.array_distinct(values), lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    pairs = F.arrays_zip(F.col(PHONE_COUNTRY_CD).alias("c"), F.col(PHONE_NUM).alias("n"))
    phones = F.transform(F.filter(pairs, lambda p: p["n"] != ""), lambda p: F.concat_ws(":", p["c"], p["n"]))
    values = F.concat(each("email", F.filter(EMAIL_ADDR, lambda e: e != "")), each("phone", phones))
    return fields.select(KEY, _explode(values).alias("v")).where(F.col("v").isNotNull()).select(KEY, "v.kind", "v.value")


# --- jobs -------------------------------------------------------------------------------------


def contact_doc_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each document."""
    return current_docs(read_contact_docs(spark, data_dir))


def contact_search_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-valued search fields of every current document, written as a table sorted by
    ``doc_key`` so lookups by key read only the row groups that can hold it."""
    fields = contact_fields(read_contact_docs(spark, data_dir))
    out = new_work_dir(spark, "contact_search_fields")
    write_sorted(fields, out, [KEY])
    return spark.read.parquet(out)


def history_field_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed history columns of each current document as ``doc_key, field, packed``.
    Only columns named exactly like a history column are routed."""
    docs = read_contact_docs(spark, data_dir)
    docs = current_docs(docs, [s.column for s in routed_specs(docs, CONTACT_SPECS)])
    return route_fields(docs, KEY)


def history_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every routed history, malformed ones included, with its parts."""
    docs = read_contact_docs(spark, data_dir)
    docs = current_docs(docs, [s.column for s in routed_specs(docs, CONTACT_SPECS)])
    parts = [
        docs.select(KEY, F.lit(s.column).alias("field"), F.posexplode(split_history(s.column, s.entry_sep, s.part_sep)).alias("entry_pos", "parts"))
        for s in routed_specs(docs, CONTACT_SPECS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("entry_pos", F.col("entry_pos").cast("int"))


def contact_truncated_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current documents whose history holds a malformed entry: where the first one is and
    how many entries the cut dropped."""
    docs = read_contact_docs(spark, data_dir)
    docs = current_docs(docs, [s.column for s in routed_specs(docs, CONTACT_SPECS)])
    outs = []
    for s in routed_specs(docs, CONTACT_SPECS):
        parts = split_history(s.column, s.entry_sep, s.part_sep)
        outs.append(
            docs.select(KEY, F.lit(s.column).alias("field"), parts.alias("p"))
            .withColumn("bad", first_bad_position(F.col("p"), s.min_parts))
            .where(F.col("bad") > 0)
            .select(
                KEY,
                "field",
                (F.col("bad") - 1).cast("int").alias("bad_pos"),
                (F.col("bad") - 1).cast("int").alias("kept_entries"),
                F.size("p").cast("int").alias("total_entries"),
            )
        )
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def contact_search_field_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extracted value filed under its field name, document key and position, written
    partitioned by field so a search on one field reads only that field's files."""
    table = field_table(contact_fields(read_contact_docs(spark, data_dir)), KEY, FIELD_ARRAYS)
    out = new_work_dir(spark, "contact_search_field_table")
    table.write.partitionBy("field").parquet(out)
    return spark.read.parquet(out).select(KEY, "field", "pos", "value")


def email_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-to-key lookup: each address with the documents that carry it, written sorted
    by address."""
    fields = contact_fields(read_contact_docs(spark, data_dir), ("email_hist",))
    lookup = email_values(fields).select("email", KEY).distinct()
    out = new_work_dir(spark, "email_value_lookup")
    write_sorted(lookup, out, ["email", KEY])
    return spark.read.parquet(out)


def phone_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-to-key lookup: each (country code, number) with the documents that carry it."""
    fields = contact_fields(read_contact_docs(spark, data_dir), ("phn_hist",))
    lookup = phone_values(fields).select("country_cd", "phone_num", KEY).distinct()
    out = new_work_dir(spark, "phone_value_lookup")
    write_sorted(lookup, out, ["phone_num", "country_cd", KEY])
    return spark.read.parquet(out).select("country_cd", "phone_num", KEY)


def shared_contact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and numbers found in at least two documents."""
    values = contact_values(contact_fields(read_contact_docs(spark, data_dir)))
    counted = values.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("doc_count"))
    return counted.where(F.col("doc_count") >= 2)


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped into identities: connected components of documents sharing a
    non-empty address or phone number."""
    fields = contact_fields(read_contact_docs(spark, data_dir))
    edges = contact_values(fields).select(KEY, F.concat_ws("|", "kind", "value").alias("value"))
    comps = connected_components(fields.select(KEY), edges, node=KEY, value="value")
    return comps.select(KEY, F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size"))


def contact_identity_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per identity cluster its documents and the shared values that link them, the most specific first.

    A value ranks by how many values of its cluster fewer documents carry.  The ranks come from a count of values
    per number of documents, so no task ever sorts a whole cluster."""
    values = contact_values(contact_fields(read_contact_docs(spark, data_dir)))
    carried = values.join(contact_identity_clusters(spark, data_dir).select(KEY, "cluster_id"), KEY)
    counted = carried.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("doc_count"), F.min("cluster_id").alias("cluster_id"))
    counted = counted.where("doc_count > 1")
    rarer = Window.partitionBy("cluster_id").orderBy("doc_count").rowsBetween(Window.unboundedPreceding, -1)
    alike = counted.groupBy("cluster_id", "doc_count").agg(F.count(F.lit(1)).alias("values"))
    ranks = alike.withColumn("specificity_rank", F.coalesce(F.sum("values").over(rarer), F.lit(0)) + 1).drop("values")
    ranked = counted.join(ranks, ["cluster_id", "doc_count"])
    return carried.drop("cluster_id").join(ranked, ["kind", "value"]).select("cluster_id", KEY, "kind", "value", "doc_count", "specificity_rank")


def _identities(current: DataFrame, most_docs: int) -> tuple[DataFrame, DataFrame]:
    """``doc_key, identity_id`` of current documents, and their addresses and numbers without placeholders."""
    values = contact_values(search_fields(current, KEY))
    counts = values.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("docs"))
    # Few values are placeholders, but they have many rows: leaving them out first keeps these rows where they are.
    own = values.join(counts.where(F.col("docs") > most_docs), ["kind", "value"], "left_anti")
    links = own.select(KEY, F.concat_ws("|", "kind", "value").alias("value"))
    found = connected_components(current.select(KEY), links, node=KEY, value="value")
    return found.select(KEY, F.col("component").alias("identity_id")), own


def golden_records(docs: DataFrame, most_docs: int = 5) -> DataFrame:
    """One record per identity among contact document versions: its best name, and all addresses and numbers.

    Documents that share an address or number are one identity, transitively.  A value that more than ``most_docs``
    documents carry is a placeholder: it links nothing and is left out.  The name is that of the newest
    document that has one."""
    current = current_docs(docs, ["full_name", *[s.column for s in routed_specs(docs, CONTACT_SPECS)]])
    identities, own = _identities(current, most_docs)

    named = F.when(F.col("full_name").isNotNull(), F.struct((-F.unix_micros(VERSION)).alias("age"), KEY, "full_name"))
    people = current.select(KEY, VERSION, "full_name").join(identities, KEY).groupBy("identity_id").agg(
        F.count(F.lit(1)).alias("doc_count"), F.min(named)["full_name"].alias("full_name"), F.max(VERSION).alias(VERSION)
    )

    def all_of(kind: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("value"))))

    reached = own.join(identities, KEY).groupBy("identity_id").agg(all_of("email").alias("emails"), all_of("phone").alias("phones"))
    none = F.array().cast("array<string>")
    return people.join(reached, "identity_id", "left").select(
        "identity_id", "doc_count", "full_name", F.coalesce("emails", none).alias("emails"), F.coalesce("phones", none).alias("phones"), VERSION
    )


def contact_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate contact documents merged into one record per identity."""
    return golden_records(read_contact_docs(spark, data_dir))


def identity_crosswalk(before: DataFrame, now: DataFrame, most_docs: int = 5) -> DataFrame:
    """Where each identity among the document versions ``before`` went among those of ``now``, by the rules of :func:`golden_records`.

    One row per old and new identity that share documents, with their number and whether the old identity was
    ``split``, ``merged`` with others, ``renamed`` or ``kept``."""
    old, new = (
        _identities(current_docs(docs, [s.column for s in routed_specs(docs, CONTACT_SPECS)]), most_docs)[0].withColumnRenamed("identity_id", name)
        for docs, name in ((before, "old_id"), (now, "new_id"))
    )
    pairs = old.join(new, KEY).groupBy("old_id", "new_id").agg(F.count(F.lit(1)).alias("doc_count"))
    parts, sources = (pairs.groupBy(c).agg(F.count(F.lit(1)).alias(n)) for c, n in (("old_id", "_parts"), ("new_id", "_sources")))
    change = (
        F.when(F.col("_parts") > 1, "split").when(F.col("_sources") > 1, "merged")
        .when(F.col("old_id") != F.col("new_id"), "renamed").otherwise("kept")
    )
    return pairs.join(parts, "old_id").join(sources, "new_id").select("old_id", "new_id", "doc_count", change.alias("change"))


#: When the identities that other systems hold were published, unless told otherwise.
PUBLISHED_AT = datetime(2026, 2, 8, tzinfo=UTC)


def contact_identity_crosswalk(spark: SparkSession, data_dir: str, published_at: datetime = PUBLISHED_AT) -> DataFrame:
    """The identities published at ``published_at`` mapped to the present ones, so that holders of old ids can follow."""
    docs = read_contact_docs(spark, data_dir)
    return identity_crosswalk(docs.where(F.col(VERSION) < F.lit(published_at)), docs)


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and documents per e-mail domain (the lower-cased text after the last @)."""
    emails = email_values(contact_fields(read_contact_docs(spark, data_dir), ("email_hist",)))
    # Java lowers these two letters by context; each stands for one letter here.
    domain = F.lower(F.translate(F.substring_index("email", "@", -1), "İΣ", "iσ"))
    with_domain = emails.where(F.col("email").contains("@")).withColumn("domain", domain).where(F.col("domain") != "")
    return with_domain.groupBy("domain").agg(
        F.count(F.lit(1)).alias("addresses"), F.countDistinct(KEY).alias("docs")
    )


def phone_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers, distinct numbers and documents per country code."""
    phones = phone_values(contact_fields(read_contact_docs(spark, data_dir), ("phn_hist",)))
    return phones.groupBy(F.col("country_cd")).agg(
        F.count(F.lit(1)).alias("numbers"),
        F.countDistinct("phone_num").alias("distinct_numbers"),
        F.countDistinct(KEY).alias("docs"),
    )


def approx_distinct_emails(spark: SparkSession, data_dir: str, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog estimate of the distinct non-empty addresses of current documents."""
    emails = email_values(contact_fields(read_contact_docs(spark, data_dir), ("email_hist",))).where(F.col("email") != "")
    return emails.agg(approx_distinct("email", rsd).cast("double").alias("emails_estimate"))


def contact_email_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses each document version gained over the version before it.

    Versions are the distinct ``(doc_key, updated_at)``; the previous version is found with
    the bucketed neighbour operator, so a document with very many versions is still spread
    over many tasks."""
    docs = read_contact_docs(spark, data_dir)
    versions = latest_by_key(docs.select(KEY, VERSION, EMAIL_SPEC.column), [KEY, VERSION], [])
    emails = extract(versions, EMAIL_SPEC).select(KEY, VERSION, EMAIL_ADDR)
    bucket = floor_div(F.unix_micros(F.col(VERSION)), MICROS_PER_DAY)
    with_prev = neighbour(emails, [KEY], [VERSION], bucket, [EMAIL_ADDR], "prev", "p_")
    return with_prev.where(F.col("p_exists")).select(
        KEY, VERSION, F.explode(F.array_except(EMAIL_ADDR, F.col(f"p_{EMAIL_ADDR}"))).alias("email")
    )
