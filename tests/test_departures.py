"""Hand-worked edge cases of text checks."""

from pyspark.sql import functions as F


def test_domains_use_simple_case_mapping(spark, tmp_path):
    from keyedflow.plans.contacts import email_domain_counts

    # Made-up addresses whose domains hold letters that Java lowers by context.
    row = [("C1", "A", "a@İX.TEST:2020,b@AΣ:2021", None)]
    docs = spark.createDataFrame(row, "doc_key string, full_name string, email_hist string, phn_hist string")
    docs.withColumn("updated_at", F.current_timestamp()).write.parquet(f"{tmp_path}/contact_docs.parquet")
    assert {r.domain for r in email_domain_counts(spark, str(tmp_path)).collect()} == {"ix.test", "aσ"}
