"""Quality classifier: a factorisation machine over words, structure and metadata.

A document's features are its hashed words, statistics of its structure and
its recorded length. Every feature has a weight and a short vector, and each
pair of features interacts by the product of their vectors. The sum over all
pairs is half of (the square of the sum less the sum of the squares), so a
score takes time linear in the number of distinct words.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.labelled import in_fold, labelled_sample

WORD_BUCKETS = 1 << 16
RANK = 8
LABELLED_ROWS = 12_000
ACCEPT = 0.7

SYMBOLS = b"#*$%&|<>"
LETTERS = bytes(range(ord("a"), ord("z") + 1))
DIGITS = b"0123456789"
STRUCTURE = ["symbols", "symbols_per_word", "upper", "exclamation", "digits", "word_length", "distinct_words",
             "repeated_lines", "line_words", "length", "recorded_length", "bias"]
N_FEATURES = WORD_BUCKETS + len(STRUCTURE)


def document_features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one whole text; words have unit length together."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.lower().split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    hashed = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_BUCKETS
    ids, counts = np.unique(hashed, return_counts=True)
    values = np.sqrt(counts)
    n, size = max(len(words), 1), max(len(raw), 1)
    count = lambda chars: len(raw) - len(raw.translate(None, chars))
    lower, upper = count(LETTERS), count(LETTERS.upper())
    structure = [
        4 * count(SYMBOLS) / size, count(SYMBOLS) / n, 2 * upper / max(lower + upper, 1), raw.count(b"!") / n,
        4 * count(DIGITS) / size, len(raw) / n / 10, len(ids) / n, (len(lines) - len(set(lines))) / max(len(lines), 1),
        min(n / max(len(lines), 1), 100) / 100, math.log1p(len(text)) / 10,
        math.log1p(max(len(text) if n_chars is None else n_chars, 0)) / 10, 1.0,
    ]
    return (
        np.concatenate([ids, np.arange(WORD_BUCKETS, N_FEATURES)]),
        np.concatenate([values / max(np.sqrt(len(words)), 1), np.minimum(structure, 3.0)]),
    )


class FactorisationMachine:
    """Weights and vectors of all features, fitted to 0/1 labels by adaptive gradient steps."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        # Column 0 holds the weights, the others the vectors.
        self.table = np.zeros((N_FEATURES, 1 + RANK), np.float32)
        self.table[:, 1:] = rng.normal(0, 0.05, (N_FEATURES, RANK))
        self.rng = rng

    def _sums(self, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = self.table[ids] * values[:, None]
        sums = np.add.reduceat(rows, starts)
        squares = np.add.reduceat(rows[:, 1:] ** 2, starts)
        return rows, sums, sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)

    def scores(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The probability of label 1 for each document."""
        if not features:
            return np.zeros(0)
        ids, values, starts = _joined(features)
        return 1 / (1 + np.exp(-np.clip(self._sums(ids, values, starts)[2].astype(float), -30, 30)))

    def fit(self, features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 8,
            batch: int = 128, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
        """Fit to the labelled documents; both labels weigh the same together."""
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        seen = np.full_like(self.table, 1e-6)
        for _ in range(epochs):
            order = self.rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                ids, values, starts = _joined([features[i] for i in chosen])
                rows, sums, raw = self._sums(ids, values, starts)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) * weights[chosen]
                of = np.repeat(np.arange(len(chosen)), np.diff(np.append(starts, len(ids))))
                slope = (error[of] * values)[:, None] * np.hstack([np.ones((len(ids), 1)), sums[of, 1:] - rows[:, 1:]])
                touched, place = np.unique(ids, return_inverse=True)
                step = np.stack([np.bincount(place, slope[:, k], len(touched)) for k in range(1 + RANK)], axis=1)
                step = step / len(chosen) + decay * self.table[touched]
                seen[touched] += step**2
                self.table[touched] -= rate * step / np.sqrt(seen[touched])
        return self


def _joined(features: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = [len(ids) for ids, _ in features]
    ids, values = (np.concatenate(part) for part in zip(*features))
    return ids, values.astype(np.float32), np.cumsum([0, *lengths[:-1]])


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, usable=None) -> FactorisationMachine:
    """Fit the model on at most ``rows`` labelled documents, whose features alone reach the driver.

    ``usable`` says which rows of ``labels`` may be learned from. Without
    usable rows every score is about one half.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [document_features(*row) for row in zip(batch.column("text").to_pylist(), batch.column("n_chars").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"),
                 pa.array([i.astype("<i4").tobytes() for i, _ in found], pa.binary()),
                 pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary())],
                ["doc_id", "quality", "ids", "values"],
            )

    sample = labelled_sample(docs, labels, rows, usable).select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text", F.col("n_chars").cast("long"))
    table = sample.mapInArrow(features, "doc_id long, quality int, ids binary, values binary").toArrow().sort_by("doc_id")
    found = [(np.frombuffer(i, "<i4"), np.frombuffer(v, "<f4")) for i, v in zip(table["ids"].to_pylist(), table["values"].to_pylist())]
    return FactorisationMachine().fit(found, table["quality"].to_numpy())


def score_documents(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Every document with its ``score`` and ``predicted``; columns of these names are replaced.

    Null and empty texts are scored by their structure alone, and repeated
    rows each get a score.
    """
    table = docs.sparkSession.sparkContext.broadcast(model.table)

    @F.pandas_udf("double")
    def scored(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        fitted = FactorisationMachine.__new__(FactorisationMachine)
        fitted.table = table.value
        for texts, lengths in columns:
            out = []
            for at in range(0, len(texts), 256):
                rows = zip(texts[at:at + 256], lengths[at:at + 256])
                out.append(fitted.scores([document_features(t, None if pd.isna(n) else int(n)) for t, n in rows]))
            yield pd.Series(np.concatenate(out) if out else np.zeros(0))

    return (
        docs.withColumn("score", scored("text", F.col("n_chars").cast("long")))
        .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    held_out = in_fold("doc_id", 4, 2)
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), usable=~held_out)
    return score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
