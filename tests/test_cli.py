"""The command-line job runner."""

import pytest

from keyedflow.__main__ import jobs, main


def test_list_and_run(spark, scratch, data_root, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(jobs()) and "replication_lag" in listed and "read_writes" not in listed
    assert main(["lag_histogram", f"{data_root}/sf0.001", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
    with pytest.raises(Exception):
        main(["lag_histogram", f"{data_root}/sf0.001", f"{scratch}/out"])
