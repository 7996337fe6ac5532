"""The corpus pipeline over tables with repeated rows."""

import os

import corpus_pipeline
import pytest


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline_keeps_one_of_each_document(spark, data_root, tmp_path, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    for name in ("documents", "labels", "benchmark"):
        rows = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        if name == "documents":
            rows = rows.unionByName(rows.limit(40))
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "n_tokens").filter("doc_id is not null").collect()
    assert len(set(out)) == len(out) > 50
