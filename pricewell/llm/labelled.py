"""Labelled documents, all or a bounded sample, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_ids(labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """Each labelled ``doc_id`` with its ``quality`` of 0 or 1.

    ``usable`` filters ``labels`` first. Ids that are labelled both ways are
    left out, as are null labels.
    """
    return (
        labels.where(F.col("quality").isin(0, 1) & (F.lit(True) if usable is None else usable))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
        .where(F.col("quality") == F.col("_most"))
        .select("doc_id", "quality")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, usable: Column | None = None) -> DataFrame:
    """At most ``rows`` documents with their ``quality`` of 0 or 1, chosen by a hash of their id.

    The labels count as in ``labelled_ids``. The chosen ids are at most ``rows``
    pairs of numbers, so they are sent to every task and the texts are not shuffled.
    A column ``quality`` of ``docs`` is replaced.
    """
    chosen = labelled_ids(labels, usable).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.drop("quality").join(F.broadcast(chosen), "doc_id")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a hash of the id puts the row into ``fold``; a null id never is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))
