"""The pipeline's stages hand on documents and accept odd ones."""

import corpus_pipeline
from helpers import data_dir


def test_stages_on_odd_rows(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, data_dir("odd"))
            assert kept.columns == docs.columns and kept.count() <= rows.count(), name
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).count() > 0
