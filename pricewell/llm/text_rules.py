"""Quality rules: statistics of whole texts, judged by isolation forests.

Every text gets the counts that hand-written rules use. Documents that fail
a base rule go. For the others, isolation forests grown on labelled good
documents measure how few random splits set a document apart: one forest for
each family of related statistics, so that one odd family is enough. A
family's threshold lies where the labelled rows say that bad documents begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.labelled import labelled_ids
from pricewell.session import materialize

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
LOWER = bytes(range(ord("a"), ord("z") + 1))
UPPER = LOWER.upper()
WINDOW_WORDS = 5

TREES = 100
DEPTH = 10
CELL_SHARE = 256
GOOD_COST = 20.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FAMILIES = {
    "symbols": ["symbol_share", "symbols_per_word"],
    "case": ["upper_share", "exclamation_share"],
    "repetition": ["repeat_share", "dup_line_share", "distinct_share"],
    "shape": ["word_length", "line_words"],
}
FEATURES = [name for family in FAMILIES.values() for name in family]


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = dict.fromkeys(words)
    if len(seen) == len(words):
        return 0
    seen.update(zip(seen, range(len(seen))))
    ids = np.fromiter(map(seen.__getitem__, words), np.int64, len(words))
    # Name each run exactly: as one number while that fits, else by ranks of its parts.
    runs, base = ids[:n], len(seen)
    limit = base
    for k in range(1, window):
        if limit * base >= 2**62:
            runs = np.unique(runs, return_inverse=True)[1]
            limit = len(words)
        runs = runs * base + ids[k:n + k]
        limit *= base
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(words), bool)
    starts = np.flatnonzero(np.isin(runs, twice))
    for k in range(window):
        covered[starts + k] = True
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts and the features of one whole text; null counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n = len(words)
    chars = len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    lower = len(raw) - len(raw.translate(None, LOWER))
    upper = len(raw) - len(raw.translate(None, UPPER))
    some = max(n, 1)
    return [n, chars, symbols, dup_lines, repeats], [
        symbols / max(chars, 1), symbols / some,
        upper / max(upper + lower, 1), text.count("!") / some,
        repeats / some, dup_lines / max(len(lines), 1), len(set(words)) / some ** 0.8,
        chars / some, min(n / max(len(lines), 1), 100.0),
    ]


class IsolationForest:
    """Path lengths over random splits of the space that the labelled rows span.

    Each tree halves its cells at a random place in a random feature, down to
    ``depth``. A path ends in the first cell that holds no more than one in
    ``CELL_SHARE`` of the good rows, all of which are counted. A row far from
    them ends after few splits.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, rng: np.random.Generator, trees: int = TREES, depth: int = DEPTH):
        self.trees, self.depth = trees, depth
        self.lengths = np.zeros((trees, 2**depth))
        features, cuts = [], []
        low, high = (np.broadcast_to(edge, (trees, 1, len(edge))) for edge in (low, high))
        for _ in range(depth):
            feature = np.where(high > low, rng.random(high.shape), -1.0).argmax(axis=2)[..., None]
            cut = rng.uniform(np.take_along_axis(low, feature, 2), np.take_along_axis(high, feature, 2))
            features.append(feature[..., 0])
            cuts.append(cut[..., 0])
            middle = [low.copy(), high.copy()]
            for edge in middle:
                np.put_along_axis(edge, feature, cut, 2)
            low = np.stack([low, middle[0]], axis=2).reshape(trees, -1, low.shape[2])
            high = np.stack([middle[1], high], axis=2).reshape(trees, -1, high.shape[2])
        self.feature, self.cut = np.hstack(features).astype(np.int8), np.hstack(cuts)

    def cells(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For one tree after the other, the number of the deepest cell that holds each row."""
        index = np.arange(len(rows))
        for feature, cut in zip(self.feature, self.cut):
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (rows[index, feature[at]] >= cut[at])
            yield at - (2**self.depth - 1)

    def set_counts(self, counts: np.ndarray) -> None:
        """Set where paths end, from the good rows in each deepest cell of each tree."""
        total = int(counts[0].sum())
        sizes = [counts * (min(CELL_SHARE, total) / total)]
        for _ in range(self.depth):
            sizes.append(sizes[-1].reshape(self.trees, -1, 2).sum(axis=2))
        lengths, ended = np.zeros((self.trees, 1)), np.zeros((self.trees, 1), bool)
        for level, size in enumerate(reversed(sizes)):
            if level:
                lengths, ended = lengths.repeat(2, axis=1), ended.repeat(2, axis=1)
            lengths = np.where(ended, lengths, level + _mean_depth(size))
            ended = ended | (size <= 1)
        self.lengths = lengths

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """The mean path length of each row, to three places; short paths mark rows that stand apart."""
        total = np.zeros(len(rows))
        for lengths, cells in zip(self.lengths, self.cells(rows)):
            total += lengths[cells]
        return np.round(total / self.trees, 3)


def _mean_depth(rows: np.ndarray) -> np.ndarray:
    """Expected further splits to isolate one of ``rows`` rows."""
    some = np.maximum(rows, 2.0)
    return np.where(rows < 2, 0.0, 2 * (np.log(some - 1) + 0.5772156649) - 2 * (some - 1) / some)


def threshold(paths: np.ndarray, good: np.ndarray, bad: np.ndarray, cost: float = GOOD_COST) -> float:
    """The path length below which rejecting pays: a good row lost weighs ``cost`` bad rows caught.

    ``paths`` are distinct and ascending, with the good and bad rows of each.
    Minus infinity if no threshold pays.
    """
    gain = np.cumsum(bad - cost * good)
    best = int(np.argmax(gain)) if len(gain) else -1
    if best < 0 or gain[best] <= 0:
        return -np.inf
    after = paths[best + 1] if best + 1 < len(paths) else paths[best] + 1
    return float((paths[best] + after) / 2)


class TextRules:
    """A forest and a threshold for each family of statistics."""

    def __init__(self, low: np.ndarray, high: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.columns = [[FEATURES.index(name) for name in names] for names in FAMILIES.values()]
        self.forests = [IsolationForest(low[columns], high[columns], rng) for columns in self.columns]
        self.cuts = [-np.inf] * len(self.forests)

    def paths(self, features: np.ndarray) -> np.ndarray:
        """The path length of each row in each family."""
        return np.column_stack([f.path_lengths(features[:, columns]) for f, columns in zip(self.forests, self.columns)])

    def margins(self, features: np.ndarray) -> np.ndarray:
        """By how much each row's path exceeds the threshold, in its worst family; negative: anomalous."""
        worst = np.full(len(features), np.inf)
        for columns, forest, cut in zip(self.columns, self.forests, self.cuts):
            if np.isfinite(cut):
                worst = np.minimum(worst, forest.path_lengths(features[:, columns]) - cut)
        return worst


def fit_text_rules(docs: DataFrame, labels: DataFrame) -> TextRules:
    """Grow the forests and set their thresholds from all labelled documents.

    Documents that fail a base rule take no part. Without labelled rows of
    both kinds only the base rules judge. Spark counts the rows of each cell
    and path length, so only tables bounded by the forests' size reach the driver.
    """
    measured = text_measures(docs, ["doc_id"]).where(~F.col("base_failed"))
    rows = materialize(measured.join(labelled_ids(labels), "doc_id").select((F.col("quality") == 1).alias("good"), "features"))
    edges = [f(F.col("features")[i]) for f in (F.min, F.max) for i in range(len(FEATURES))]
    good, bad, *edges = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *edges).first()
    if not good or not bad:
        return TextRules(np.zeros(len(FEATURES)), np.zeros(len(FEATURES)))
    rules = TextRules(*np.array(edges, float).reshape(2, -1))
    _count_cells(rows.where("good"), rules)
    _set_thresholds(rows, rules)
    return rules


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))


def _count_cells(good: DataFrame, rules: TextRules) -> None:
    """Count the good rows in every cell of every tree."""
    shape = (len(rules.forests), TREES, 2**DEPTH)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            features = _features(batch)
            for family, (forest, columns) in enumerate(zip(rules.forests, rules.columns)):
                for tree, cells in enumerate(forest.cells(features[:, columns])):
                    counts[family, tree] += np.bincount(cells, minlength=shape[2])
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts.ravel()[found])], ["cell", "n"])

    found = good.select("features").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(shape, np.int64)
    counts.ravel()[found["cell"].to_numpy()] = found["n"].to_numpy()
    for forest, cells in zip(rules.forests, counts):
        forest.set_counts(cells)


def _set_thresholds(rows: DataFrame, rules: TextRules) -> None:
    """Set one family's threshold after the other, each on the rows that the families before it keep."""
    names = [f"path_{family}" for family in range(len(rules.forests))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("good"), *map(pa.array, rules.paths(_features(batch)).T)], ["good", *names])

    left = materialize(rows.mapInArrow(measure, ", ".join(["good boolean", *[f"{name} double" for name in names]])))
    for family, name in enumerate(names):
        found = left.groupBy(name).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values(name)
        rules.cuts[family] = threshold(*[found[c].to_numpy() for c in (name, "good", "bad")])
        left = left.where(F.col(name) >= rules.cuts[family])


def _measured(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts and the features of a batch of texts, one row each."""
    both = [text_statistics(text) for text in texts.to_pylist()]
    counts = np.array([c for c, _ in both], np.int64).reshape(len(both), len(COUNTS))
    return counts, np.array([f for _, f in both], float).reshape(len(both), len(FEATURES))


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of each document with ``base_failed`` and the features of its text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = _measured(batch.column("text"))
            results = [pa.array(base_failed(counts)), pa.array(list(features), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *results], [*keep, "base_failed", "features"])

    return docs.select(*keep, "text").mapInArrow(measure, f"{_ddl(docs, keep)}, base_failed boolean, features array<double>")


def _ddl(docs: DataFrame, columns: list[str]) -> str:
    return ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Fewer than ten words, or more than a fifth of them inside repeated runs."""
    n_words, n_repeat_words = counts[:, 0], counts[:, 4]
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def judge_texts(docs: DataFrame, rules: TextRules) -> DataFrame:
    """Every document with its counts, ``base_failed``, ``kept`` and ``margin``; other columns stay.

    Columns of ``docs`` that share a name with a result are replaced. Null
    texts count as empty, so a base rule rejects them; repeated rows are each judged.
    """
    results = [*COUNTS, "base_failed", "kept", "margin"]
    keep = [c for c in docs.columns if c not in results]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, features = _measured(batch.column("text"))
            failed, margin = base_failed(counts), rules.margins(features)
            columns = [*counts.T, failed, ~failed & (margin >= 0), margin]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *map(pa.array, columns)], [*keep, *results])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(*keep).mapInArrow(judge, f"{_ddl(docs, keep)}, {counts}, base_failed boolean, kept boolean, margin double")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule statistics and the verdict on every document of the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rules = fit_text_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_texts(docs, rules).drop("text")
