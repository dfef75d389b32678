"""Packed sequences and token matrices give back every token of every document."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from pricewell.llm.packing import join_sequences, match_and_fill, pack_documents
from pricewell.llm.token_matrices import best_fit_decreasing, token_matrices
from pricewell.llm.tokens import WordEncoder

# Made up for the tests: odd spacing, joined accents, marker strings, very long and missing texts.
TEXTS = [None, "", "a  b   c \n d", " lead", "end \n\nq  ", "café, café!", "a<|endoftext|>b", "it's we'll. 123,4",
         "x" * 5000, "many words here, " * 900, "same", "same"]


def documents(spark):
    rows = [(i if i < 11 else 10, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def encoded(name, text, plain):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = plain
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_round_trip(spark):
    packed = pack_documents(documents(spark), capacity=256, pieces_per_group=5)
    rows = packed.collect()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in join_sequences(packed).collect()}
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows)
    assert all(len(ids) <= 256 for ids in sequences.values())
    for doc_id, text in list(enumerate(TEXTS))[:10]:
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        got = np.concatenate([sequences[r.sequence_id][r.offset:r.offset + r.length] for r in pieces])
        assert got.tolist() == encoded("word_bpe_49k.json", text, False) + [0]
        assert all(r.length == 256 for r in pieces[:-1])
    assert sum(r.doc_id == 10 for r in rows) == 2
    assert pack_documents(documents(spark).limit(0)).count() == 0


def test_matching_needs_few_bins():
    sizes = np.random.default_rng(2).integers(1, 100, 3000)
    bins, offsets = match_and_fill(sizes, 100)
    used = np.bincount(bins, sizes)
    assert used.max() <= 100 and len(used) <= 1.02 * np.ceil(sizes.sum() / 100)
    for b in range(50):
        inside = np.flatnonzero(bins == b)
        order = inside[np.argsort(offsets[inside])]
        assert offsets[order].tolist() == (np.cumsum(sizes[order]) - sizes[order]).tolist()


def test_best_fit_takes_the_tightest_row():
    sizes = np.random.default_rng(4).integers(1, 65, 400)
    rooms, rows = [], []
    for item in np.argsort(-sizes, kind="stable").tolist():
        fitting = [room for room in rooms if room >= sizes[item]]
        row = rooms.index(min(fitting)) if fitting else len(rooms)
        if not fitting:
            rooms.append(64)
        rooms[row] -= sizes[item]
    rows = best_fit_decreasing(sizes, 64)
    assert sorted(64 - sum(sizes[i] for i in row) for row in rows) == sorted(rooms)


def test_matrices_round_trip(spark):
    found = {}
    for r in token_matrices(documents(spark).where("doc_id < 10"), capacity=128, matrix_rows=4, window_tokens=900).collect():
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.positions, "<u2")
        assert len(ids) == len(positions) == r.n_rows * 128 == r.cu_seqlens[-1]
        for a, b, doc_id, piece in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.pieces):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 128 == (b - 1) // 128
            if doc_id is not None:
                found[doc_id, piece] = ids[a:b].tolist()
    for doc_id, text in list(enumerate(TEXTS))[:10]:
        pieces = [found[key] for key in sorted(found) if key[0] == doc_id]
        assert sum(pieces, []) == encoded("byte_bpe_50k.json", text, True) + [50256]


def test_words_beside_line_breaks_are_learnt_once():
    words = [f"{a}{b}{end}" for a in ("stone", "River", "café") for b in ("s", "ing", "X") for end in ("", ".", ",")]
    texts = [f"{a}\n{b}" for a in words for b in words] + ["İ, a", "a.\n\nB", "a \nb\n", "\nb.\r\n\r\nc", "x\n\n\ny"]
    for name, keep_spaces, plain in (("byte_bpe_50k.json", True, True), ("word_bpe_49k.json", False, False)):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        encoder, tokenizer = WordEncoder(path, keep_spaces, plain), Tokenizer.from_file(path)
        whole = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [e.ids for e in whole]
        assert len(encoder.ids) < 4 * len(words)


def test_words_are_kept_once_whatever_punctuation_follows():
    # Made up for the test: separators, accents that lower-casing adds, odd white space and markers in capitals.
    odd = ["a\0b, \0", "İ, İstanbul.", "x \ny,", "end.\n\nB, ", "é, Å; ﬁ.", "<|ENDOFTEXT|> a<|endoftext|>, b", "it's, 'LL.", ""]
    words = [f"{a}{b}" for a in ("stone", "river", "café") for b in ("s", "ing", "ed", "er")]
    texts = [" ".join(["so", *[word + end for word in words]]) for end in ("", ",", ".", ";", "!?", "&&&")]
    for name, keep_spaces, plain in (("byte_bpe_50k.json", True, True), ("word_bpe_49k.json", False, False)):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        encoder = WordEncoder(path, keep_spaces, plain)
        ids = encoder.encode(texts)
        assert len(encoder.ids) <= len(words) + 1
        assert [np.frombuffer(i, "<u4").tolist() for i in ids + encoder.encode(odd)] == [encoded(name, t, plain) for t in texts + odd]
