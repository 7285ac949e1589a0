"""Physical-plan properties: JVM-side evaluation, pushdown and column pruning."""

import re

import pytest

from keyedflow.__main__ import jobs
from keyedflow.operators.lookup import lookup
from keyedflow.plans import contacts

PYTHON_NODES = re.compile(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(jobs()))
def test_no_python_in_job_plans(spark, data_root, name):
    df = jobs()[name](spark, f"{data_root}/sf0.001")
    assert not PYTHON_NODES.search(_plan(df))


def test_key_lookup_reaches_the_scan(spark, data_root):
    writes = spark.read.parquet(f"{data_root}/sf0.01/probe_writes.parquet")
    plan = _plan(lookup(writes, {"run_id": 1, "id": 7}, ["write_ns"]))
    assert re.search(r"PushedFilters: \[.*EqualTo\(run_id,1\).*EqualTo\(id,7\)", plan)


def test_email_jobs_read_only_needed_columns(spark, data_root):
    df = contacts.email_domain_counts(spark, f"{data_root}/sf0.01")
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", _plan(df)).group(1)
    assert "phn_hist" not in schema and "full_name" not in schema and "email_hist" in schema
