"""Weighted minhash signatures of texts as multisets of word runs (BagMinHash).

A run that occurs c times weighs c. Each run has random points in time, from
Poisson processes over the layers (0,1], (1,2], (2,4], (4,8] ... of its
weight; a text takes part in the layers below its weight, and in a part of
the highest one. Each point belongs to one register, and a register keeps its
earliest point. Two texts keep the same point with a probability equal to
their weighted Jaccard similarity: the sum of the smaller weights over the sum
of the larger ones. Few points per text are ever drawn, since late ones
cannot be the earliest of a register.
"""

from __future__ import annotations

import math
import zlib

import numpy as np

RUN_WORDS = 5
BANDS, BAND_ROWS = 25, 5
REGISTERS = BANDS * BAND_ROWS

_STEP, _A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


def word_runs(text: str | None, length: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the runs of ``length`` words of a text, and how often each occurs.

    Letter case of A to Z does not count. A text of fewer words is one run; without words there is none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashed = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    n = max(len(words) - length + 1, 1)
    runs = np.full(n, min(len(words), length), np.uint64)
    for k in range(min(length, len(words))):
        runs = mix(runs * _STEP + hashed[k:k + n])
    return np.unique(runs, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The exact weighted Jaccard similarity of two texts' runs."""
    total = int(a[1].sum() + b[1].sum())
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][in_a], b[1][in_b]).sum())
    return shared / (total - shared) if total else 0.0


def signatures(texts: list[tuple[np.ndarray, np.ndarray]], registers: int = REGISTERS) -> np.ndarray:
    """One row for each text: a 16-bit hash of the earliest point of every register.

    Texts without runs have rows of one fixed value.
    """
    first = np.full(len(texts) * registers, np.inf)
    weight = np.array([int(counts.sum()) for _, counts in texts])
    limit = registers * (math.log(registers) + 3) / np.maximum(weight, 1)
    todo = np.flatnonzero(weight)
    while len(todo):
        runs = np.concatenate([texts[i][0] for i in todo])
        counts = np.concatenate([texts[i][1] for i in todo])
        owner = np.repeat(todo, [len(texts[i][0]) for i in todo])
        low = 0
        while len(runs):
            width = max(low, 1)
            _draw(first, registers, owner, mix(runs ^ mix(np.array([low], np.uint64))), counts, low, width, limit)
            low += width
            more = counts > low
            runs, counts, owner = runs[more], counts[more], owner[more]
        todo = todo[np.isinf(first.reshape(len(texts), registers)[todo]).any(axis=1)]
        limit[todo] *= 2
    return (mix(first.view(np.uint64)) >> np.uint64(48)).astype("<u2").reshape(len(texts), registers)


def _draw(first: np.ndarray, registers: int, owner: np.ndarray, seeds: np.ndarray, counts: np.ndarray, low: int,
          width: int, limit: np.ndarray) -> None:
    """Enter into ``first`` the points of one layer up to each text's time limit."""
    time, drawn, step = np.zeros(len(seeds)), 0, 1
    while len(seeds):
        number = np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64)
        draws = mix(seeds[:, None] + number * _STEP)
        waits = -np.log(((draws >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width
        times = np.cumsum(np.concatenate([time[:, None], waits], axis=1), axis=1)[:, 1:]
        early = times <= limit[owner][:, None]
        if width > 1:  # the mark of a point says how high in the layer it lies
            early &= low + (mix(draws + _A) % np.uint64(width)).astype(np.int64) < counts[:, None]
        row, column = np.nonzero(early)
        place = owner[row] * registers + (mix(draws[row, column] + _B) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, times[row, column])
        going = times[:, -1] <= limit[owner]
        seeds, owner, counts, time = seeds[going], owner[going], counts[going], times[going, -1]
        drawn, step = drawn + step, min(2 * step, 64)


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One key per band of each signature; equal bands have equal keys."""
    rows = signature.astype(np.uint64).reshape(len(signature), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(rows.shape[2]):
        keys = mix(keys * _STEP + rows[:, :, k])
    return keys.view(np.int64)
