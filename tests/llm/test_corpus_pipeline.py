"""The whole pipeline on a small corpus whose rows clash with the names of results or lack ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pricewell.llm.mixing import mix_sources


def test_pipeline_keeps_the_callers_columns_and_returns_token_ids(spark, data_dir, scratch):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    own = docs.withColumns({"quality": F.lit("mine"), "score": F.lit(7), "kept": F.lit("yes")})
    own.write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(str(data_dir / "sf0.001" / "labels.parquet")).write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, own, scratch)
        assert kept.columns == own.columns, name
        assert {tuple(r) for r in kept.select("quality", "score", "kept").distinct().collect()} == {("mine", 7, "yes")}, name
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert packed and all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in packed)


def test_sources_survive_the_mix_without_ids(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet")).withColumn("doc_id", F.lit(None).cast("long"))
    mixed = mix_sources(docs)
    assert mixed.select("source").distinct().count() == docs.select("source").distinct().count()
    assert 0.7 < mixed.count() / docs.count() < 1.4
