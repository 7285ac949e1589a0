"""Where jobs put the folders they create: tables, checkpoints, quarantine and landing.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir``, so every
executor and a restarted driver see the same files.  A job never writes to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/keyedflow/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def named_in(folder: str, glob: str) -> str:
    """Path of what ``folder`` holds under names that match ``glob``.  A table is one file or a folder of part files;
    streams read both by this pattern, while a filter on file names would pass over the parts."""
    return f"{folder.rstrip('/')}/{{{glob}}}"
