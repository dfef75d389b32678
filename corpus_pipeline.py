"""From raw documents to packed training sequences.

Each stage works on what the stage before it kept, and its result is written
before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.mixing import mix_sources
from pricewell.llm.near_duplicates import without_duplicates
from pricewell.llm.packing import pack_documents
from pricewell.llm.quality_model import fit_quality_model, score_documents
from pricewell.llm.text_rules import fit_text_rules, judge_texts
from pricewell.session import run_folder


READ = ("doc_id", "text", "n_chars")


def accepted(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: str) -> DataFrame:
    """The rows of ``docs`` for which ``verdict`` holds after ``judge``, with all their own values.

    Columns that no stage reads have other names meanwhile, as results may be called like them.
    """
    names = {c: c if c in READ else f"_own_{i}" for i, c in enumerate(docs.columns)}
    judged = judge(docs.withColumnsRenamed(names)).where(verdict)
    return judged.select(*[F.col(name).alias(c) for c, name in names.items()])


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    model = fit_quality_model(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return accepted(docs, lambda rows: score_documents(rows, model), "predicted = 1")


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that no quality rule rejects; the rules are calibrated on all labelled documents."""
    rules = fit_text_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return accepted(docs, lambda rows: judge_texts(rows, rules), "kept")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return without_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in their target mix of sources, shuffled."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of every document, and its place in its training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", accept_quality),
    ("quality rules", apply_rules),
    ("near duplicates", drop_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
