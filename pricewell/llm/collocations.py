"""Phrases whose words occur together far more often than by chance.

Counting every phrase of up to five words takes the suffix tree of the corpus, cut
off at that depth. The tree is far too large for one machine, so it is
partitioned vertically: word prefixes are grouped so that the suffixes below each
group fit a memory budget, and a prefix over the budget is extended by
another word until its parts fit. Each group's subtree is then built on its own, and the
count of a phrase is the total of the leaves below it.

Only words of ``LEAST_COUNT`` occurrences or more can be part of a frequent phrase.
A bit table of fixed size tells tasks which words may be that frequent; where it is wrong,
a suffix is carried in vain, but no count changes.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.session import materialize

LONGEST = 5                 # words in a phrase
LEAST_COUNT = 100           # occurrences of a phrase
TOP = 2_000                 # phrases returned per language
GROUP_SUFFIXES = 2_000_000  # suffixes whose subtree one task builds
FILTER_BITS = 1 << 26       # size of the table of frequent words
SLICE_BYTES = 4 << 20       # text that is split into words at once
HELD_SUFFIXES = 1_000_000   # suffixes that a task holds before it combines equal ones

UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
BREAKS = b".,;:!?\n\x0b\x0c\r"
TO_WORDS = bytes.maketrans(UPPER + BREAKS + b"\t", LOWER + b"." * len(BREAKS) + b" ")
BREAK = b"."  # also the token that ends a piece, as no word can hold it


def word_slices(texts: Iterator[str], size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The words of ``texts`` in order, with ``BREAK`` between pieces, in lists of bounded size.

    A text of any length is cut between words, so memory doesn't grow with it.
    """
    held, length = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "replace").translate(TO_WORDS)
        at = 0
        while len(raw) - at > size:
            cut = raw.rfind(b" ", at, at + size) + 1 or raw.find(b" ", at + size) + 1 or len(raw)
            yield b"".join(held + [raw[at:cut]]).replace(BREAK, b" . ").split()
            held, length, at = [], 0, cut
        held += [raw[at:], BREAK]
        length += len(raw) - at + 1
        if length > size:
            yield b"".join(held).replace(BREAK, b" . ").split()
            held, length = [], 0
    if held:
        yield b"".join(held).replace(BREAK, b" . ").split()


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[str]]]:
    """Each batch's texts, one language after the other."""
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        rows = defaultdict(list)
        for row, lang in enumerate(langs):
            rows[lang].append(row)
        texts = batch.column("text")
        for lang, places in rows.items():
            yield lang, (texts[row].as_py() for row in places)


def numbered(words: list[bytes], numbers: defaultdict) -> np.ndarray:
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def hashed(lang: bytes, phrase: bytes) -> int:
    """A phrase's unsigned hash, the same in Spark (``phrase_hash``)."""
    return xxhash.xxh64_intdigest(lang + b"\n" + phrase, 42)


def phrase_hash():
    return F.xxhash64(F.concat("lang", F.lit("\n"), "phrase"))


# ------------------------------------------------------------ prefix counts

def counted_prefixes(docs: DataFrame, words: int, longer: set[tuple[str, str]] | None = None) -> DataFrame:
    """``n`` per ``lang`` and ``phrase`` of so many ``words``; those that extend a phrase in ``longer`` if given."""
    shared = docs.sparkSession.sparkContext.broadcast(longer)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in by_language(batches):
            heads = {p.encode() for of, p in shared.value if of == lang} if words > 1 else None
            if heads is not None and not heads:
                continue
            found, before = defaultdict(int), []
            for tokens in word_slices(texts):
                tokens = before + tokens
                if words == 1:
                    numbers = defaultdict(count().__next__)
                    totals = np.bincount(numbered(tokens, numbers), minlength=len(numbers))
                    for word, n in zip(numbers, totals.tolist()):
                        found[word] += n
                else:
                    before = tokens[len(tokens) - words + 1:]
                    firsts = {h.split(b" ", 1)[0] for h in heads}
                    for i, word in enumerate(tokens[:len(tokens) - words + 1]):
                        if word in firsts and BREAK not in (phrase := tokens[i:i + words]) and b" ".join(phrase[:-1]) in heads:
                            found[b" ".join(phrase)] += 1
            found.pop(BREAK, None)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                pa.array(list(found.values()), pa.int64())], ["lang", "phrase", "n"])

    return docs.mapInArrow(counts, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_bits(words: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits, set at the hashes of ``words``; Spark builds it in parts of 4 KB."""
    place = F.pmod(phrase_hash(), F.lit(FILTER_BITS)) + 1
    parts = words.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part, bits in parts.collect():
        table[part - 1] = np.frombuffer(bits, np.uint8)
    return table.ravel()


class Partition:
    """Which group each suffix belongs to: ``heavy`` prefixes are extended, all others are hashed to cells of groups."""

    def __init__(self, heavy: dict[tuple[str, str], int], groups: np.ndarray):
        self.heavy, self.groups = heavy, groups


def partition_prefixes(docs: DataFrame, words: DataFrame, total: int, budget: int) -> Partition:
    """Extend prefixes until each has at most ``budget`` suffixes, then pack them into groups of about that size.

    There are at most ``total / budget`` heavy prefixes of each length, and
    eight cells for each group, so what reaches the driver grows with the number of groups alone.
    """
    cells = 8 * (total // budget + 1)
    loads, heavy = np.zeros(cells, np.int64), {}
    prefixes = words
    for length in range(1, LONGEST):
        light = prefixes.where(F.col("n") <= budget).groupBy(F.pmod(phrase_hash(), F.lit(cells)).alias("cell")).agg(F.sum("n").alias("n"))
        for cell, n in light.collect():
            loads[cell] += n
        over = {(r.lang, r.phrase): r.n for r in prefixes.where(F.col("n") > budget).collect()}
        heavy |= over
        if not over or length == LONGEST - 1:
            break
        prefixes = materialize(counted_prefixes(docs, length + 1, set(over)))
    groups, group, held = np.zeros(cells, np.int64), 0, 0
    for cell, load in enumerate(loads.tolist()):
        if held and held + load > budget:
            group, held = group + 1, 0
        groups[cell] = group
        held += load
    return Partition(heavy, groups)


# ------------------------------------------------------------------ suffixes

def combined(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Equal suffixes as one leaf with their total, in order, and the node of each leaf at every depth.

    The tree is built from the root down: a node is its parent and one more word.
    """
    node, depths = np.zeros(len(rows), np.int32), []
    width = int(rows.max(initial=0)) + 1
    for column in rows.T:
        node = np.unique(node.astype(np.int64) * width + column, return_inverse=True)[1].astype(np.int32)
        depths.append(node)
    first = np.zeros(int(node.max(initial=-1)) + 1, np.int64)
    first[node] = np.arange(len(node))
    totals = np.bincount(node, counts, len(first)).astype(np.int64)
    return rows[first], totals, [d[first] for d in depths]


def squeezed(raw: bytes) -> bytes:
    """``raw`` compressed, behind its size."""
    return struct.pack("<Q", len(raw)) + pa.compress(raw, "zstd", asbytes=True)


def unsqueezed(data: bytes) -> bytes:
    return pa.decompress(data[8:], struct.unpack_from("<Q", data)[0], "zstd", asbytes=True)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed: first all their lowest bytes, then the higher ones, most of which are zero."""
    return squeezed(values.astype("<i8")[:, None].view(np.uint8).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(unsqueezed(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def suffix_blocks(docs: DataFrame, bits: np.ndarray, partition: Partition) -> DataFrame:
    """Every suffix of two or more words that may be frequent, in blocks of one ``lang`` and ``grp``.

    A block holds its ``words``, its distinct suffixes as word numbers from 1, and their ``counts``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((bits, partition))

    def blocks(lang: str, names: list[bytes], rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        _, partition = shared.value
        rows, counts, _ = combined(rows, np.ones(len(rows), np.int64))
        tag, cells = lang.encode(), len(partition.groups)
        heavy = {p.encode() for of, p in partition.heavy if of == lang}
        light = np.array([partition.groups[hashed(tag, w) % cells] if w not in heavy else -1 for w in names], np.int64)
        group = light[rows[:, 0]]
        for at in np.flatnonzero(group < 0).tolist():
            suffix = [names[i] for i in rows[at] if i]
            for length in range(2, len(suffix) + 1):
                prefix = b" ".join(suffix[:length])
                if prefix not in heavy:
                    group[at] = partition.groups[hashed(tag, prefix) % cells]
                    break
        order = np.argsort(group, kind="stable")
        rows, counts, group = rows[order], counts[order], group[order]
        starts = np.flatnonzero(np.diff(group, prepend=-2))
        for start, end in zip(starts, [*starts[1:], len(group)]):
            if group[start] >= 0:  # suffixes that end within heavy prefixes are counted already
                used, places = np.unique(np.append(rows[start:end].ravel(), 0), return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang], pa.string()), pa.array([group[start]], pa.int64()),
                    pa.array([squeezed(b" ".join(names[i] for i in used[1:]))], pa.binary()),
                    pa.array([packed(places[:-1].reshape(-1, LONGEST).T.ravel())], pa.binary()),
                    pa.array([packed(counts[start:end])], pa.binary()),
                ], ["lang", "grp", "words", "suffixes", "counts"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, _ = shared.value
        held = {}
        for lang, texts in by_language(batches):
            tag = lang.encode()
            if lang not in held:
                held[lang] = {}, [b""], []  # numbers of frequent words, their names, and suffixes
            state = held[lang]
            before = np.zeros(0, np.int64)
            for tokens in word_slices(texts):
                local = defaultdict(count().__next__)
                places = numbered(tokens, local)
                numbers = np.zeros(len(local), np.int64)
                for at, word in enumerate(local):
                    number = state[0].get(word)
                    if number is None and word != BREAK:
                        h = hashed(tag, word) % FILTER_BITS
                        if bits[h >> 3] >> (h & 7) & 1:
                            number = state[0][word] = len(state[1])
                            state[1].append(word)
                    numbers[at] = number or 0
                row = np.concatenate([before, numbers[places]])
                full = max(len(row) - LONGEST + 1, 0)
                before = row[full:]
                state[2].append(windows(row[:full], row))
                if sum(map(len, state[2])) > HELD_SUFFIXES:
                    yield from blocks(lang, state[1], np.concatenate(state[2]))
                    state[2].clear()
            state[2].append(windows(before, np.append(before, np.zeros(LONGEST, np.int64))))
        for lang, (_, names, rows) in held.items():
            yield from blocks(lang, names, np.concatenate(rows))

    return docs.mapInArrow(suffixes, "lang string, grp long, words binary, suffixes binary, counts binary")


def windows(starts: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The suffixes at the first ``len(starts)`` places of ``row``, cut before their first 0; those of one word are left out."""
    at = np.flatnonzero((starts > 0) & (row[1:len(starts) + 1] > 0))
    out = np.zeros((len(at), LONGEST), np.int32)
    alive = np.ones(len(at), bool)
    for k in range(LONGEST):
        word = row[at + k]
        alive &= word > 0
        out[:, k] = np.where(alive, word, 0)
    return out


def subtree_counts(blocks: DataFrame, partition: Partition, least: int) -> DataFrame:
    """``n`` of every phrase of two or more words that occurs ``least`` times or more, except heavy prefixes."""
    shared = blocks.sparkSession.sparkContext.broadcast(set(partition.heavy))

    def frequent(table: pa.Table) -> pa.Table:
        found = []
        by_lang = defaultdict(list)
        for lang, *block in zip(*(table.column(c).to_pylist() for c in ("lang", "words", "suffixes", "counts"))):
            by_lang[lang].append(block)
        for lang, parts in by_lang.items():
            numbers, rows, counts = defaultdict(count(1).__next__), [], []
            for words, suffixes, totals in parts:
                names = unsqueezed(words).decode().split(" ")
                places = np.append(0, numbered(names, numbers)).astype(np.int32)
                rows.append(places[unpacked(suffixes).reshape(LONGEST, -1).T])
                counts.append(unpacked(totals))
            leaves, totals, depths = combined(np.concatenate(rows), np.concatenate(counts))
            names = ["", *numbers]
            for length in range(2, LONGEST + 1):
                node = depths[length - 1]
                sums = np.bincount(node, totals).astype(np.int64)
                first = np.zeros(len(sums), np.int64)
                first[node] = np.arange(len(node))
                for at in np.flatnonzero((sums >= least) & (leaves[first, length - 1] > 0)).tolist():
                    phrase = " ".join(names[i] for i in leaves[first[at], :length].tolist())
                    if (lang, phrase) not in shared.value:
                        found.append((lang, phrase, int(sums[at])))
        return pa.Table.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found) if found else ((), (), ()), (pa.string(), pa.string(), pa.int64()))],
            ["lang", "phrase", "n"])

    return blocks.groupBy("grp").applyInArrow(frequent, "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, budget: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Every phrase of one to five words that occurs ``least`` times or more, with ``n``; and the words per ``lang``."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = materialize(counted_prefixes(texts, 1))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= least)
    total = frequent.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    partition = partition_prefixes(texts, frequent, total, budget)
    counts = subtree_counts(suffix_blocks(texts, frequent_bits(frequent), partition), partition, least)
    heavy = [(lang, phrase, n) for (lang, phrase), n in partition.heavy.items() if " " in phrase]
    known = spark.createDataFrame(heavy, "lang string, phrase string, n long").where(F.col("n") >= least)
    return materialize(frequent.unionByName(counts).unionByName(known)), sizes


# ------------------------------------------------------------------- scores

def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of each ``lang`` by how much their parts attract each other.

    ``docs`` has ``lang`` and ``text``; other columns are ignored. A null
    language is ``und`` and a null text is empty. Words are what blanks and tabs
    separate, in lower case for A to Z, and no phrase crosses punctuation
    or a line. ``a`` is a phrase's count, ``l`` and ``r`` are those of its two parts where it
    is cut, and ``score`` is 1000 times how much more often it occurs than
    its parts would meet by chance among ``n`` words. The cut that scores lowest
    counts. A phrase that never occurs outside one longer phrase is left out.
    Repeated rows count again; without texts there is no phrase.
    """
    phrases, sizes = frequent_phrases(docs, least, budget)
    words = F.split("phrase", " ")
    longer = phrases.where(F.size(words) > 1).select("lang", words.alias("w"), F.col("n").alias("a"))
    size = F.size("w")
    joined = lambda part: F.array_join(part, " ")
    # A longer phrase that always surrounds a phrase implies one that is a single word longer.
    inner = longer.where(size > 2).select("lang", "a", F.explode(F.array(
        joined(F.slice("w", F.lit(1), size - 1)), joined(F.slice("w", F.lit(2), size - 1)))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    cuts = longer.select("lang", "a", joined(F.col("w")).alias("phrase"), "w", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.slice("w", F.lit(1), F.col("k"))).alias("first"),
        joined(F.slice("w", F.col("k") + 1, F.size("w"))).alias("rest"))
    count_of = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    scored = (
        cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
        .withColumn("score", F.expr("(1000 * cast(a as decimal(17,0)) * cast(total as decimal(17,0))) div (cast(l as decimal(17,0)) * cast(r as decimal(17,0)))"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "total")).alias("cut"))
        .join(inner, ["lang", "phrase"], "left").where(F.col("within").isNull() | (F.col("within") < F.col("cut.a"))))
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (
        scored.select("lang", "phrase", "cut.a", "cut.l", "cut.r", F.col("cut.total").alias("n"), "cut.score")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of every language of the corpus."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
