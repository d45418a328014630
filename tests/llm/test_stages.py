"""Every stage of the corpus pipeline on odd rows, columns named like the stages' own, and no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

TAKEN = ("_id", "_other", "_spans", "row", "id", "key", "print", "class", "component", "node", "score", "predicted",
         "n_hit", "items", "kept_in", "removed", "start", "stop", "quality", "item_id")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_columns_and_survives_odd_rows(spark, small_dir, name, stage):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, None, None, None, None), (-2, "", "en", "a", 0),
                                 (-2, "", "en", "a", 0), (-3, "many words " * 50_000, "en", "a", 1)], documents.schema)
    rows = documents.limit(40).union(odd).select("*", *[F.lit(c).alias(c) for c in TAKEN])
    result = stage(spark, rows, small_dir)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.columns == rows.columns
        assert all(r[c] == c for r in result.select(*TAKEN).collect() for c in TAKEN)
    assert 0 < result.count() <= rows.count()
    assert stage(spark, documents.limit(0), small_dir).count() == 0
