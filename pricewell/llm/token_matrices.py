"""Packed binary token matrices, filled by best-fit decreasing.

Documents become byte-level token ids. The longest pieces are placed first,
each into the open row with the least sufficient room, found in a segment
tree over the room left. A matrix row holds whole pieces one after another
and then padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.tokens import encoder, groups_of, tokenizer_path

ROW_TOKENS = 2048
MATRIX_ROWS = 64
WINDOW_TOKENS = 16_000_000
END_ID = 50256

MATRICES = pa.schema([
    ("n_rows", pa.int32()),
    ("n_tokens", pa.int64()),
    ("ids", pa.binary()),
    ("positions", pa.binary()),
    ("cu_seqlens", pa.list_(pa.int32())),
    ("doc_ids", pa.list_(pa.int64())),
    ("pieces", pa.list_(pa.int32())),
])
MATRICES_DDL = ("n_rows int, n_tokens long, ids binary, positions binary, cu_seqlens array<int>, "
                "doc_ids array<long>, pieces array<int>")


class RoomTree:
    """Counts open rows by the room they have left and finds the tightest that still fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """A row with the least room of at least ``size``, and that room; None if no row has it."""
        node, counts = size + self.leaves, self.counts
        while not counts[node]:
            while node & 1:  # a right child: everything larger hangs from an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """The items of each row, longest first, for items of 1 to ``capacity``."""
    tree, rows = RoomTree(capacity), []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        found = tree.take(size)
        if found:
            row, room = found
        else:
            row, room = len(rows), capacity
            rows.append([])
        rows[row].append(item)
        if room > size:
            tree.add(room - size, row)
    return rows


def _matrices(items: list[tuple[int, int, bytes]], capacity: int, matrix_rows: int) -> Iterator[pa.RecordBatch]:
    rows = best_fit_decreasing(np.array([len(ids) // 2 for _, _, ids in items]), capacity)
    ramp = np.arange(capacity, dtype="<u2").tobytes()
    width = 2 * capacity
    out = []
    for at in range(0, len(rows), matrix_rows):
        ids, positions, ends, docs, pieces = [], [], [0], [], []
        block = rows[at:at + matrix_rows]
        for k, row in enumerate(block):
            for item in row:
                doc_id, piece, part = items[item]
                ids.append(part)
                positions.append(ramp[:len(part)])
                ends.append(ends[-1] + len(part) // 2)
                docs.append(doc_id)
                pieces.append(piece)
            padding = (k + 1) * capacity - ends[-1]
            if padding:
                ids.append(np.full(padding, END_ID, "<u2").tobytes())
                positions.append(ramp[:2 * padding])
                ends.append(ends[-1] + padding)
                docs.append(None)
                pieces.append(None)
        n_tokens = sum(b - a for a, b, p in zip(ends, ends[1:], pieces) if p is not None)
        out.append((len(block), n_tokens, b"".join(ids), b"".join(positions), ends, docs, pieces))
        if len(out) * matrix_rows * width >= 8_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), MATRICES)], schema=MATRICES)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), MATRICES)], schema=MATRICES)


def token_matrices(docs: DataFrame, tokenizer: str | None = None, capacity: int = ROW_TOKENS,
                   matrix_rows: int = MATRIX_ROWS, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """All documents as matrices of ``matrix_rows`` rows of ``capacity`` token ids.

    ``ids`` is a row-major matrix of little-endian unsigned 16-bit ids,
    ``positions`` has the same shape and restarts from 0 at each segment, and
    ``cu_seqlens`` holds the segments' cumulative ends over the whole matrix,
    from 0. ``doc_ids`` and ``pieces`` name each segment; both are null for
    padding. A document longer than a row is cut into full rows and a rest,
    so its pieces in order give back every id. A null or empty text is its
    end id alone; an empty table gives no rows.

    Each task packs its own part of the table in windows of about
    ``window_tokens`` ids: no shuffle, memory bounded by the window, and at
    most one window's last rows stay partly empty.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path(tokenizer, "byte_bpe_50k.json"), True, True, "<u2").encode
        end, width = np.array([END_ID], "<u2").tobytes(), 2 * capacity
        items, held = [], 0
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for a, b in groups_of(texts):
                for doc_id, ids in zip(doc_ids[a:b], encode(texts[a:b])):
                    ids += end
                    items += [(doc_id, at // width, ids[at:at + width]) for at in range(0, len(ids), width)]
                    held += len(ids) // 2
                if held >= window_tokens:
                    yield from _matrices(items, capacity, matrix_rows)
                    items, held = [], 0
        if items:
            yield from _matrices(items, capacity, matrix_rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, MATRICES_DDL)


def corpus_token_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole corpus as packed token matrices, ready for a training loader."""
    return token_matrices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
