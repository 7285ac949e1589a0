"""Reading the document tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.workspace import new_work_dir, table_path

#: Columns of the documents table; every stage of a corpus pipeline takes and returns them.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, job: str) -> DataFrame:
    """The same rows, read back from Parquet files in the shared checkpoint folder.

    Later steps start from the files, so a lost executor costs a read and not the work before it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_fold(doc_id, folds: int, fold: int):
    """Whether a document is in one of ``folds`` parts by the CRC-32 of its id; null ids are in none."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
