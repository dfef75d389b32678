"""Language-model scores of texts from a trie of word trigrams.

The model learns from all training documents: every word, pair and triple of
words with its count, also those that occur only once. A word's
probability is its discounted share after the two words before it; what the
discount leaves goes to its probability after one word, and from there to
its overall frequency. Probabilities sum to one for any context.

The trie lies in the shared folder in shards of bounded size, split by the first word. Tasks
map the files they need into memory instead of loading them, so the folder
must be mounted as a file system on every machine.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.bag_minhash import mix
from pricewell.llm.collocations import packed, unpacked
from pricewell.llm.labelled import in_fold
from pricewell.llm.ngram_trie import PROBABILITIES, RisingSequence, quantise, save
from pricewell.session import materialize, run_folder

DISCOUNT = 0.75
SHARD_TOKENS = 3_000_000
FLUSH_TOKENS = 6_000_000
SLICE_BYTES = 2_000_000
HASH_BYTES = 1 << 18

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
_LETTERS[65:91] = _LETTERS[97:123]  # A to Z count as a to z
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
END_HASH = np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=1)
def _weights(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(int(_PRIME), size), _powers(pow(int(_PRIME), -1, 2**64), size)


def _word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word of ``data``.

    Words are hashed many at once: with weights that are powers of one number,
    a word's hash is a difference of running sums, moved back to the start.
    """
    up, down = _weights(1 << max(len(data) - 1, HASH_BYTES - 1).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * up[:len(data)], dtype=np.uint64)])
    return mix((sums[stops] - sums[starts]) * down[starts]) | np.uint64(2)


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of every text and for the end after each text, and the tokens per text."""
    raw = [text.encode("utf-8", "replace") + b"\n" for text in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    starts, stops = edges[0::2], edges[1::2]
    words, a = np.empty(len(starts), np.uint64), 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(stops, starts[a] + HASH_BYTES, side="right")))
        words[a:b] = _word_hashes(data[starts[a]:stops[b - 1]], starts[a:b] - starts[a], stops[a:b] - starts[a])
        a = b
    last = np.cumsum([len(r) for r in raw])
    before = np.searchsorted(starts, last)
    counts = np.diff(before, prepend=0) + 1
    tokens = np.full(len(words) + len(texts), END_HASH)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(texts)), counts - 1)] = words
    return tokens, counts


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs with about ``SLICE_BYTES`` in ``column``; a longer value has a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
    group = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _partial_counts(keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]):
    """Count keys within a task and send each shard one sorted list, so repeated keys travel once."""

    def flush(shards: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(shards.astype(np.min_scalar_type(int(shards.max()))), kind="stable")
        shards, keys, rows = shards[order], keys[order], []
        cuts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(keys)]):
            own = np.sort(keys[a:b])
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            steps = np.diff(own[first], prepend=np.uint64(0))
            rows.append((int(shards[a]), packed(steps), packed(np.diff(np.append(first, b - a)))))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["shard", "steps", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in _slices(batch, batch.schema.names[0]):
                held.append(keys_of(part))
                size += len(held[-1][0])
                if size >= FLUSH_TOKENS:
                    yield flush(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if size:
            yield flush(*map(np.concatenate, zip(*held)))

    return count


def _count(table: DataFrame, shards: int, keys_of, write: Callable[[int, np.ndarray, np.ndarray], tuple]) -> list[tuple]:
    """Count the keys of ``table`` over all tasks, let ``write`` store each shard, and return one short row per shard."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(shard: int, parts: list) -> pa.RecordBatch:
            made = write(shard, *_merged(*(np.concatenate(side) for side in zip(*parts))))
            return pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (shard, *made)], ["shard", "entries", "total"])

        current, parts = None, []
        for batch in batches:
            for shard, steps, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if shard != current and parts:
                    yield finish(current, parts)
                    parts = []
                current = shard
                parts.append((np.cumsum(unpacked(steps).view(np.uint64), dtype=np.uint64), unpacked(counts)))
        if parts:
            yield finish(current, parts)

    lists = table.mapInArrow(_partial_counts(keys_of), "shard int, steps binary, counts binary")
    return (
        lists.repartition(shards, "shard").sortWithinPartitions("shard")
        .mapInArrow(merge, "shard long, entries long, total long").collect()
    )


class Trie:
    """The model's files, mapped into memory when first used."""

    def __init__(self, folder: str, word_starts: tuple[int, ...], tokens: int, contexts: int):
        self.folder, self.word_starts, self.tokens, self.shards = folder, word_starts, tokens, contexts
        self.words = word_starts[-1]
        self.width = -(-(self.words + 1) // contexts)
        self.id_bytes = -(-(self.words + 1).bit_length() // 8)
        self.open: dict[str, object] = {}

    def __reduce__(self):
        return _trie, (self.folder, self.word_starts, self.tokens, self.shards)

    def array(self, name: str) -> np.ndarray | None:
        if name not in self.open:
            path = f"{self.folder}/{name}.npy"
            self.open[name] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return self.open[name]

    def level(self, name: str) -> RisingSequence | None:
        if name not in self.open:
            path = f"{self.folder}/{name}"
            self.open[name] = RisingSequence(path) if os.path.exists(f"{path}.size.npy") else None
        return self.open[name]

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The word ids of all texts, stored in ``id_bytes`` each, and the tokens per text."""
        parts = column.to_pylist()
        raw = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, self.id_bytes)
        ids = np.zeros((len(raw), 8), np.uint8)
        ids[:, :self.id_bytes] = raw
        return ids.view("<i8").ravel(), np.array([len(p) // self.id_bytes for p in parts], np.int64)

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """The id of each word, or ``words + 1`` if training never saw it."""
        distinct, place = np.unique(hashes, return_inverse=True)
        ids = np.full(len(distinct), self.words + 1, np.int64)
        shards = _word_shard(distinct, len(self.word_starts) - 1)
        for shard in np.unique(shards):
            known = self.array(f"words-{shard}")
            if known is not None and len(known):
                a, b = np.searchsorted(shards, [shard, shard + 1])
                at = np.minimum(np.searchsorted(known, distinct[a:b]), len(known) - 1)
                ids[a:b] = np.where(known[at] == distinct[a:b], at + self.word_starts[shard], ids[a:b])
        return ids[place]

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        """How often training saw each word."""
        counts = np.zeros(len(ids), np.int64)
        shards = np.searchsorted(self.word_starts, ids, side="right") - 1
        for shard in np.unique(shards[ids < self.words]):
            of = (shards == shard) & (ids < self.words)
            counts[of] = self.array(f"counts-{shard}")[ids[of] - self.word_starts[shard]]
        return counts

    def context_keys(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard and key of pairs of word ids."""
        shard = first // self.width
        return shard, ((first - shard * self.width) * (self.words + 1) + second).astype(np.uint64)

    def probabilities(self, ids: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability after the words ``two`` and ``one`` places before, and its plain one.

        The tokens are those of whole texts in order; the start of a text has the id ``words``.
        """
        plain = (self.word_counts(ids) + 0.5) / (self.tokens + 0.5 * (self.words + 1))
        result = plain.copy()
        pair = np.full(len(ids), -1, np.int64)
        shard, key = self.context_keys(one, ids)
        for s, of in _by_shard(shard, one <= self.words):
            rest = self.array(f"rest2-{s}")
            if rest is not None:
                result[of] *= PROBABILITIES[rest[one[of] - s * self.width]]
                of = of[ids[of] < self.words]
                pair[of] = at = self.level(f"pairs-{s}").find(key[of])
                result[of[at >= 0]] += PROBABILITIES[self.array(f"share2-{s}")[at[at >= 0]]]
        # The two words before a token are the pair that the token before it ended.
        context = np.where(one == self.words, -1, np.append(-1, pair[:-1]))
        for s, of in _by_shard(two // self.width, context >= 0):
            result[of] *= PROBABILITIES[self.array(f"rest3-{s}")[context[of]]]
            of = of[ids[of] < self.words]
            at = self.level(f"triples-{s}").find((context[of] * (self.words + 1) + ids[of]).astype(np.uint64))
            result[of[at >= 0]] += PROBABILITIES[self.array(f"share3-{s}")[at[at >= 0]]]
        return result, plain


@lru_cache(maxsize=2)
def _trie(*known) -> Trie:
    return Trie(*known)


def _word_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _by_shard(shards: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its ``wanted`` entries."""
    of = np.flatnonzero(wanted)
    if len(of):
        own = shards[of].astype(np.min_scalar_type(int(shards[of].max())))
        order = np.argsort(own, kind="stable")
        own, of = own[order], of[order]
        cuts = np.flatnonzero(np.append(True, own[1:] != own[:-1])).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(of)]):
            yield int(own[a]), of[a:b]


def _contexts(ids: np.ndarray, counts: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids one and two places before each token of its own text."""
    one, two = np.append(start, ids[:-1]), np.append([start, start], ids[:-2])[:len(ids)]
    first = np.cumsum(counts) - counts
    one[first] = start
    two[first] = start
    second = first[counts > 1] + 1
    two[second] = start
    return one, two


def _shares(folder: str, level: int, shard: int, context: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> None:
    """Store the discounted share of each entry and, per context, the mass that is left."""
    save(f"{folder}/share{level}-{shard}.npy", quantise((counts - DISCOUNT) / totals[context]))
    given = np.bincount(context, counts - DISCOUNT, len(totals))
    save(f"{folder}/rest{level}-{shard}.npy", quantise(1 - given / np.maximum(totals, 1)))


def train(docs: DataFrame, learn: Column, shard_tokens: int = SHARD_TOKENS) -> tuple[Trie, DataFrame]:
    """The trie of the documents where ``learn`` holds, and all documents as word ids.

    The second result has the columns of ``docs`` without ``text``, and ``ids``,
    which replaces a column of that name.
    """
    spark = docs.sparkSession
    folder = urlparse(run_folder(spark, "language_model"))
    if folder.scheme not in ("", "file"):
        raise ValueError("the shared folder must be mounted as a file system to map the model's files")
    folder = folder.path
    os.makedirs(folder)
    size = docs.where(learn).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / 6 / shard_tokens))

    def word_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = token_hashes([t or "" for t in batch.column(0).to_pylist()])
        return _word_shard(hashes, shards), hashes

    def write_words(shard: int, hashes: np.ndarray, counts: np.ndarray) -> tuple[int, int]:
        save(f"{folder}/words-{shard}.npy", hashes)
        save(f"{folder}/counts-{shard}.npy", counts)
        return len(hashes), int(counts.sum())

    sizes = {row[0]: row[1:] for row in _count(docs.where(learn).select("text"), shards, word_keys, write_words)}
    starts = np.concatenate([[0], np.cumsum([sizes.get(s, (0, 0))[0] for s in range(shards)])])
    trie = _trie(folder, tuple(starts.tolist()), sum(total for _, total in sizes.values()), shards)
    words = trie.words

    others = [c for c in docs.columns if c.lower() not in ("text", "ids")]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)

    def as_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, "text"):
                hashes, counts = token_hashes([t or "" for t in part.column("text").to_pylist()])
                ids = trie.word_ids(hashes).astype("<i8")[:, None].view(np.uint8)[:, :trie.id_bytes].tobytes()
                ends = trie.id_bytes * np.cumsum(counts)
                cut = [ids[a:b] for a, b in zip([0, *ends[:-1]], ends)]
                yield pa.RecordBatch.from_arrays([*map(part.column, others), pa.array(cut, pa.binary())], [*others, "ids"])

    encoded = materialize(docs.mapInArrow(as_ids, f"{schema}, ids binary"))
    lessons = encoded.where(learn).select("ids")

    def pair_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = trie.ids(batch.column(0))
        return trie.context_keys(_contexts(ids, counts, words)[0], ids)

    def write_pairs(shard: int, keys: np.ndarray, counts: np.ndarray) -> tuple[int, int]:
        low = shard * trie.width
        totals = np.bincount((keys // np.uint64(words + 1)).astype(np.int64), counts, min(trie.width, words + 1 - low))
        RisingSequence.write(f"{folder}/pairs-{shard}", keys)
        _shares(folder, 2, shard, (keys // np.uint64(words + 1)).astype(np.int64), counts, totals)
        return len(keys), int(counts.sum())

    _count(lessons, shards, pair_keys, write_pairs)

    def triple_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = trie.ids(batch.column(0))
        one, two = _contexts(ids, counts, words)
        shard, key = trie.context_keys(two, one)
        context = np.full(len(ids), -1, np.int64)
        for s, of in _by_shard(shard, one < words):  # a text's first word has no pair before it
            pairs = trie.level(f"pairs-{s}")
            if pairs is not None:
                context[of] = pairs.find(key[of])
        kept = context >= 0
        return shard[kept], (context[kept] * (words + 1) + ids[kept]).astype(np.uint64)

    def write_triples(shard: int, keys: np.ndarray, counts: np.ndarray) -> tuple[int, int]:
        context = (keys // np.uint64(words + 1)).astype(np.int64)
        totals = np.bincount(context, counts, len(trie.array(f"share2-{shard}")))
        RisingSequence.write(f"{folder}/triples-{shard}", keys)
        _shares(folder, 3, shard, context, counts, totals)
        return len(keys), int(counts.sum())

    _count(lessons, shards, triple_keys, write_triples)
    return trie, encoded


def score_texts(encoded: DataFrame, trie: Trie) -> DataFrame:
    """The scores of documents given as word ids: each gets the log10 probability of its words and its end.

    ``base_score`` is the score by plain word frequencies and ``n_known``
    counts the tokens that training saw. An empty text is its end alone.
    Results replace columns of the same name.
    """
    results = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    others = [c for c in encoded.columns if c.lower() not in ("ids", *results)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, "ids"):
                ids, counts = trie.ids(part.column("ids"))
                likely, plain = trie.probabilities(ids, *_contexts(ids, counts, trie.words))
                first = np.cumsum(counts) - counts
                sums = [np.add.reduceat(x, first) for x in ((ids < trie.words).astype(np.int64), np.log10(plain), np.log10(likely))]
                columns = [counts, sums[0], np.full(len(part), trie.tokens), *sums[1:]]
                yield pa.RecordBatch.from_arrays([*map(part.column, others), *map(pa.array, columns)], [*others, *results])

    schema = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in others)
    return encoded.mapInArrow(
        score, f"{schema}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is under a model of the others; a fifth of the ids is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", in_fold("doc_id", 5, 1).alias("held_out"), "text")
    trie, encoded = train(docs, ~F.col("held_out"))
    return score_texts(encoded, trie)
