"""Best-fit packing of documents into training sequences by matching large items.

A document becomes its token ids and one end id. Only a document longer than
a sequence is cut, into pieces of a full sequence and one rest. A piece above
a third of a sequence is large: at most two of them fit together, so large
pieces are matched in pairs first, and smaller ones then go where they leave
the least room.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.tokens import encoder, groups_of, tokenizer_path
from pricewell.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES_PER_GROUP = 5_000  # packed by one task, which holds their token ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, spread long"


def cut_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every document, with its ids as little-endian unsigned 32-bit numbers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text is one piece that holds only the end id. Rows that share a
    ``doc_id`` are documents of their own. ``spread`` is a hash that deals
    pieces out evenly, repeated documents included. ``tokenizer`` defaults to
    the word-level vocabulary in the folder that TOKENIZER_DIR names.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path(tokenizer, "word_bpe_49k.json"), False, False).encode
        end, width, seen = np.array([END_ID], "<u4").tobytes(), 4 * capacity, 0
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in groups_of(texts):
                rows = []
                for doc_id, ids in zip(doc_ids[a:b], encode(texts[a:b])):
                    ids += end
                    for at in range(0, len(ids), width):
                        part = ids[at:at + width]
                        crc, seen = zlib.crc32(part), seen + 1
                        spread = zlib.crc32(f"{doc_id} {at} {seen}".encode(), crc)
                        rows.append((doc_id, at // width, at // 4, len(part) // 4, crc, part, spread))
                names = [f.split()[0] for f in PIECES.split(", ")]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def match_and_fill(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there, for items of 1 to ``capacity``.

    The largest unmatched large item takes the largest other one that still
    fits beside it. Every larger item has fewer possible partners than a
    smaller one, so this greedy choice pairs as many as can be paired.
    """
    order = np.argsort(-sizes, kind="stable")
    large = order[sizes[order] * 3 > capacity]
    small = order[len(large):]
    bins, offsets = np.empty(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[int] = []

    waiting = large[::-1].tolist()  # ascending by size
    lengths = sizes[large[::-1]].tolist()
    while waiting:
        item, size = waiting.pop(), lengths.pop()
        bins[item], left = len(room), capacity - size
        at = bisect_right(lengths, left) - 1
        if at >= 0:
            partner = waiting.pop(at)
            bins[partner], offsets[partner] = len(room), size
            left -= lengths.pop(at)
        room.append(left)

    open_bins: dict[int, list[int]] = {}
    for b, left in enumerate(room):
        open_bins.setdefault(left, []).append(b)
    gaps = sorted(open_bins)
    for item, size in zip(small.tolist(), sizes[small].tolist()):
        at = bisect_right(gaps, size - 1)
        if at < len(gaps):
            gap = gaps[at]
            b = open_bins[gap].pop()
            if not open_bins[gap]:
                del open_bins[gap], gaps[at]
        else:
            gap, b = capacity, len(room)
            room.append(capacity)
        bins[item], offsets[item] = b, capacity - gap
        left = gap - size
        if left not in open_bins:
            open_bins[left] = []
            insort(gaps, left)
        open_bins[left].append(b)
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there.

    Full pieces are sequences already. The others are dealt by hash into
    groups of about ``pieces_per_group``, each packed by one task: the number
    of groups follows the corpus while a group keeps its size, and each loses
    less than a thousandth of its sequences to the split. An empty table gives no rows.
    """
    pieces = materialize(cut_documents(docs, tokenizer, capacity))
    full, rest = pieces.where(F.col("length") == capacity), pieces.where(F.col("length") < capacity)
    groups = max(1, math.ceil(rest.count() / pieces_per_group))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "spread"], ignore_index=True)
        bins, offsets = match_and_fill(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=2 * (group["packed_in"] * 2**32 + bins) + 1, offset=offsets).drop(columns="packed_in")

    packed = (
        rest.select("*", F.pmod("spread", F.lit(groups)).alias("packed_in"))
        .groupBy("packed_in").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")
    )
    whole = full.select("*", (2 * F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(packed).drop("spread")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ids in order, with the length of each piece in them.

    A sequence has at most ``capacity`` pieces, so each group is small.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "length")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.expr("aggregate(parts, cast('' as binary), (all, p) -> all || p.ids)").alias("ids"),
        F.col("parts.length").alias("lengths"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document of the corpus, and its place in its packed sequence."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
