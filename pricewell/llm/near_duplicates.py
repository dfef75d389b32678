"""Near-duplicate documents by weighted minhash, checked on their exact word runs.

Texts are compared as multisets of runs of five words. Texts that share a
band of their signatures meet in a bucket. All pairs of a small bucket are
checked exactly. A larger one first checks its strongest spanning forests by
estimated similarity, which join most of its texts with few pairs. Buckets whose
texts are still apart then compare every text exactly with all those it is not yet
connected to, so classes are the same as if all pairs that meet were checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.llm.bag_minhash import band_keys, signatures, similarity, word_runs
from pricewell.llm.components import connected_components
from pricewell.llm.tokens import groups_of
from pricewell.session import materialize

SIMILARITY = 0.8
ESTIMATE_MARGIN = 0.12  # pairs estimated lower are left to the full comparison
SMALL_BUCKET = 3
BLOCK_TEXTS = 4_000
FORESTS = 2


def text_key() -> Column:
    """A number for the exact text; null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``text_key`` and signature of each text that has words."""
    for batch in batches:
        doc_ids, keys, texts = (column.to_pylist() for column in batch.columns)
        for a, b in groups_of([t or "" for t in texts]):
            first: dict[int, int] = {}
            for i in range(a, b):
                first.setdefault(keys[i], i)
            runs = {key: word_runs(texts[i]) for key, i in first.items()}
            signed = dict(zip(runs, map(bytes, signatures(list(runs.values())))))
            rows = [i for i in range(a, b) if len(runs[keys[i]][0])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_ids[i] for i in rows], pa.int64()), pa.array([keys[i] for i in rows], pa.int64()),
                 pa.array([signed[keys[i]] for i in rows], pa.binary())], ["doc_id", "text_key", "signature"])


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            keys = band_keys(np.array([np.frombuffer(s, "<u2") for s in batch.column(1).to_pylist()]))
            texts = np.repeat(batch.column(0).to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(texts)], ["band", "text_key"])


def spanning_forests(signed: np.ndarray, least: float, forests: int = FORESTS) -> list[tuple[int, int]]:
    """Edge-disjoint spanning forests of greatest estimated similarity, without pairs below ``least``.

    The second forest gives each text another way to its group if the exact
    check turns down an edge of the first, so fewer buckets need a full comparison.
    """
    n, edges = len(signed), []
    used: list[list[int]] = [[] for _ in range(n)]
    for _ in range(forests):
        best, parent, left = np.full(n, -1.0), np.zeros(n, np.int64), np.ones(n, bool)
        for _ in range(n):
            at = int(np.argmax(np.where(left, best, -2.0)))
            left[at] = False
            if best[at] >= least:
                edges.append((int(parent[at]), at))
                used[at].append(int(parent[at]))
                used[int(parent[at])].append(at)
            alike = (signed == signed[at]).mean(axis=1)
            alike[used[at]] = -1.0
            closer = left & (alike > best)
            best[closer], parent[closer] = alike[closer], at
    return edges


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of each bucket, of batches sorted by their first three columns."""
    held: list[tuple] = []  # the rows of the bucket that the last batch may have cut
    for batch in batches:
        rows, start = held + list(zip(*(column.to_pylist() for column in batch.columns))), 0
        for at in range(1, len(rows)):
            if rows[at][:3] != rows[start][:3]:
                yield rows[start:at]
                start = at
        held = rows[start:]
    if held:
        yield held


def _in_buckets(pairs_of: Callable[[list[tuple]], list[tuple[int, int]]]):
    """A task that returns the pairs ``pairs_of`` finds in each bucket, mostly without repeats."""

    def batch_of(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        found: list[tuple[int, int]] = []
        for bucket in _buckets(batches):
            new = {(min(p), max(p)) for p in pairs_of(bucket)} - seen
            seen |= new
            found += new
            if len(found) > 10_000:
                yield batch_of(found)
                found = []
            if len(seen) > 500_000:
                seen.clear()
        yield batch_of(found)

    return search


def _candidates(least: float):
    def pairs_of(bucket: list[tuple]) -> list[tuple[int, int]]:
        keys = [row[3] for row in bucket]
        if len(keys) <= SMALL_BUCKET:
            return list(combinations(keys, 2))
        signed = np.array([np.frombuffer(row[4], "<u2") for row in bucket])
        return [(keys[a], keys[b]) for a, b in spanning_forests(signed, least)]

    return _in_buckets(pairs_of)


def joining_pairs(texts: list[tuple[np.ndarray, np.ndarray]], groups: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of texts, given as runs, that connect the same ``groups`` as all pairs of at least ``least`` would.

    Each text is compared exactly with all others outside its group at once.
    The largest group comes last, so its texts are not compared among themselves.
    """
    _, groups, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.lexsort((groups, sizes[groups]))
    groups, texts = groups[order], [texts[i] for i in order]
    ends = np.cumsum([len(runs) for runs, _ in texts])
    starts = ends - [len(runs) for runs, _ in texts]
    _, runs = np.unique(np.concatenate([runs for runs, _ in texts]), return_inverse=True)
    counts = np.concatenate([counts for _, counts in texts])
    totals = np.add.reduceat(counts, starts)
    own, pairs = np.zeros(len(runs), counts.dtype), []
    for i in range(len(texts) - 1):
        if (groups[i + 1:] == groups[i]).all():
            continue
        mine = slice(starts[i], ends[i])
        own[runs[mine]] = counts[mine]
        shared = np.add.reduceat(np.minimum(own[runs[ends[i]:]], counts[ends[i]:]), starts[i + 1:] - ends[i])
        own[runs[mine]] = 0
        for j in i + 1 + np.flatnonzero(shared / (totals[i] + totals[i + 1:] - shared) >= least):
            if groups[j] != groups[i]:
                pairs.append((int(order[i]), int(order[j])))
                groups[groups == groups[j]] = groups[i]
    return pairs


def _joined(least: float):
    def pairs_of(bucket: list[tuple]) -> list[tuple[int, int]]:
        groups = np.array([row[4] for row in bucket])
        if (groups == groups[0]).all():
            return []
        found = joining_pairs([word_runs(row[5]) for row in bucket], groups, least)
        return [(bucket[a][3], bucket[b][3]) for a, b in found]

    return _in_buckets(pairs_of)


def _confirmed(least: float):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, texts_a, texts_b = (column.to_pylist() for column in batch.columns)
            kept = [i for i in range(len(a)) if similarity(word_runs(texts_a[i]), word_runs(texts_b[i])) >= least]
            yield pa.RecordBatch.from_arrays([pa.array([side[i] for i in kept], pa.int64()) for side in (a, b)], ["a", "b"])

    return confirm


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")


def text_classes(rows: DataFrame, least: float = SIMILARITY, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """``text_key``, smallest ``doc_id`` and ``root`` of every different text that has words.

    ``root`` is the smallest ``text_key`` of the text's class. It alone tells
    classes apart, since ids can be null or repeated.

    Equal texts are reduced to one before any comparison. A bucket of more
    than ``block_texts`` different texts is compared block against block in
    separate tasks.
    """
    texts = materialize(
        rows.select("doc_id", "text_key", "text").mapInArrow(_signed, "doc_id long, text_key long, signature binary")
        .groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")))

    banded = texts.select("text_key", "signature").mapInArrow(_banded, "band long, text_key long")
    met = materialize(banded.withColumn("n", F.count("*").over(Window.partitionBy("band"))).where("n > 1"))

    def in_blocks(members: DataFrame, *more: str) -> DataFrame:
        blocks = F.ceil(F.col("n") / block_texts).cast("int")
        block = F.pmod(F.xxhash64("text_key"), blocks).cast("int")
        return members.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
            "band", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "text_key", *more)

    def by_bucket(members: DataFrame) -> DataFrame:
        return members.repartition("band", "left", "right").sortWithinPartitions("band", "left", "right", "text_key")

    pairs = materialize(
        by_bucket(in_blocks(met).join(texts.select("text_key", "signature"), "text_key")
                  .select("band", "left", "right", "text_key", "signature"))
        .mapInArrow(_candidates(least - ESTIMATE_MARGIN), "a long, b long").distinct())

    wanted = met.select("text_key").distinct().join(texts.select("text_key", "doc_id"), "text_key")
    same = (rows["text_key"] == wanted["text_key"]) & rows["doc_id"].eqNullSafe(wanted["doc_id"])
    bodies = materialize(rows.join(wanted, same, "left_semi").dropDuplicates(["text_key"]).select("text_key", "text"))
    side = lambda name: bodies.select(F.col("text_key").alias(name), F.col("text").alias(f"text_{name}"))
    links = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _confirmed(least), "a long, b long")
    roots = connected_components(links)

    large = met.where(F.col("n") > SMALL_BUCKET).join(roots, F.col("text_key") == F.col("node"), "left").select(
        "band", "n", "text_key", F.coalesce("root", "text_key").alias("root"))
    apart = large.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    late = materialize(
        by_bucket(in_blocks(large.join(apart, "band", "left_semi"), "root").join(bodies, "text_key")
                  .select("band", "left", "right", "text_key", "root", "text"))
        .mapInArrow(_joined(least), "a long, b long"))
    if not late.isEmpty():
        roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(late))

    return texts.select("text_key", "doc_id").join(roots, F.col("text_key") == F.col("node"), "left").select(
        "text_key", "doc_id", F.coalesce("root", "text_key").alias("root"))


def duplicate_classes(docs: DataFrame, least: float = SIMILARITY, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Every document's ``class_id``: the smallest ``doc_id`` among the documents that it is connected to.

    ``docs`` needs ``doc_id`` and ``text``. Equal texts are always in one
    class, and so are texts whose runs have a weighted Jaccard similarity of
    at least ``least``, directly or through others. Documents without words
    are classes of their own. ``text_key`` identifies the exact text. Only a
    pair that shares no band can be missed (1 in 20,000 at a similarity of
    0.8), if nothing else connects its texts.

    ``class_id`` is null if all ids of a class are, and classes that share
    their smallest id share their ``class_id``.
    """
    rows = _keyed(docs)
    grouped = text_classes(rows, least, block_texts)
    first = grouped.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    classes = grouped.join(first, "root").select("text_key", "class_id", F.lit(True).alias("worded"))
    return rows.select("doc_id", "text_key").join(classes, "text_key", "left").select(
        "doc_id", F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"), "text_key")


def without_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id, or any if all ids are null.

    Documents without words all stay, but rows that repeat an id and its text
    count as one document. Null ids do not count as repeated.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    chosen = text_classes(_keyed(docs), least).groupBy("root").agg(F.min(order).alias("first")).select(
        F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"))
    keyed = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), text_key().alias("key"),
        F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False)).alias("worded"))
    one = Window.partitionBy("id", "key").orderBy(F.lit(1))
    kept = keyed.where("worded").join(
        chosen, (F.col("key") == F.col("first_key")) & F.col("id").eqNullSafe(F.col("first_id")), "left_semi")
    return (
        kept.unionByName(keyed.where(~F.col("worded") & F.col("id").isNotNull()))
        .withColumn("n", F.row_number().over(one)).where("n = 1").select("doc.*")
        .unionByName(keyed.where(~F.col("worded") & F.col("id").isNull()).select("doc.*"))
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The duplicate class of every document of the corpus."""
    return duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
