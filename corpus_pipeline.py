"""Prepare a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns documents.  Its result is written as Parquet
in the shared checkpoint folder and read again as the next stage's input, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedflow.llm.decontamination import drop_contaminated
from keyedflow.llm.mixing import mix_documents
from keyedflow.llm.near_duplicates import keep_one_of_each
from keyedflow.llm.personal import mask_personal_data
from keyedflow.llm.tables import read_table, written
from keyedflow.llm.toxicity import drop_toxic

STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of each near-duplicate group", keep_one_of_each),
    ("drop documents with benchmark passages", drop_contaminated),
    ("mask personal data", mask_personal_data),
    ("mix sources to target weights", mix_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
