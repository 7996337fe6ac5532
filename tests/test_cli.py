"""The command line runs a load into a store and single jobs."""

import os

from pyspark.sql import functions as F

from cyclebook.__main__ import main


def test_cli_load_then_job(spark, small, tmp_path, capsys):
    store = str(tmp_path / "store")
    assert main(["load", "--landing", small, "--store", store]) == 0
    assert "summary rows" in capsys.readouterr().out
    summary = spark.read.parquet(os.path.join(store, "statement_summary"))
    assert summary.count() > 0
    out = str(tmp_path / "counts")
    assert main(["job", "route_counts", "--landing", small, "--out", out]) == 0
    assert spark.read.parquet(out).filter(F.col("ROWS") > 0).count() > 0
    assert main(["job", "open_run", "--landing", small]) == 2
