"""Derived archive records, and language-model scores against counts by hand."""

from __future__ import annotations

import gzip
import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pricewell.llm.language_model import score_texts, token_hashes, train
from pricewell.llm.ngram_trie import RisingSequence
from pricewell.llm.web_archive import derive, derive_records, digest, split_page


def test_derived_records_point_to_their_response(spark):
    # A made-up capture of a page.
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n"
    page = "<html lang=fr><title>T</title><script>no()</script><p>café &amp; thé<br>b<!-- c --></p>".encode("latin-1")
    uri = {"WARC-Target-URI": "http://a.example/", "WARC-Date": "2025-01-01T00:00:00Z"}
    rows = [("<urn:uuid:1>", uri, head + page), (None, None, None), ("<urn:uuid:2>", {}, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89")]
    got = derive_records(spark.createDataFrame(rows, "record_id string, headers map<string,string>, block binary")).collect()
    assert [r.warc_type for r in got] == ["metadata", "conversion", "metadata", "metadata"]
    assert [r.refers_to for r in got[:2]] == ["<urn:uuid:1>"] * 2 and got[1].source_digest == digest(page)
    fields, block = bytes(got[1].record).split(b"\r\n\r\n")[:2]
    assert block.decode() == "café & thé\nb"
    assert f"Content-Length: {len(block)}".encode() in fields and digest(block).encode() in fields
    assert b"WARC-Refers-To-Target-URI: http://a.example/" in fields


def test_coded_bodies_are_read():
    page = b"<p>one</p>" + b"<p>two</p>" * 2000
    chunked = b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in (page[:7], page[7:])) + b"0\r\n\r\n"
    raw = zlib.compress(page)[2:-4]
    bodies = [("Content-Encoding: gzip", gzip.compress(page)), ("Content-Encoding: deflate", zlib.compress(page)),
              ("Content-Encoding: deflate", raw), ("Transfer-Encoding: chunked", chunked),
              ("Content-Encoding: gzip", page), ("Transfer-Encoding: chunked", page)]  # the last two were stored decoded
    for header, body in bodies:
        made = derive("<urn:uuid:1>", {}, f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{header}\r\n\r\n".encode() + body)
        assert b"\r\n\r\none\ntwo\ntwo\n" in made[1][9], header
        assert made[1][8] == len("one") + 2000 * len("\ntwo")
    unknown = derive("<urn:uuid:1>", {}, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: br\r\n\r\nabc")
    assert [row[0] for row in unknown] == ["metadata"]


def test_long_pages_of_open_tags_take_little_time():
    # Made-up broken pages of a megabyte each.
    for part in ("<!-- a ", "<script>x", "<title", "<html ", "<!--<script>"):
        began = time.process_time()
        split_page(part * (1_000_000 // len(part)))
        assert time.process_time() - began < 20
    assert split_page("<title>A &amp; b</title><!-- c --><p>d</p><!-- open") == ("A & b", "d\n<!-- open")


def test_rising_sequence_finds_exactly_its_values(scratch):
    rng = np.random.default_rng(1)
    for n, top in [(0, 9), (1, 1), (900, 2000), (900, 10**6), (5000, 2**45), (300, 2**63)]:
        values = np.unique(rng.integers(0, top, n).astype(np.uint64))
        RisingSequence.write(f"{scratch}/{n}-{top}", values)
        asked = np.concatenate([values, values + np.uint64(1), rng.integers(0, top, 500).astype(np.uint64)])
        places = {int(v): i for i, v in enumerate(values)}
        assert RisingSequence(f"{scratch}/{n}-{top}").find(asked).tolist() == [places.get(int(v), -1) for v in asked]


def test_words_of_long_texts_have_the_hashes_of_short_ones():
    words = [f"w{i % 700}" for i in range(120_000)] + ["x" * 600_000, "w1"]
    hashes, counts = token_hashes([" ".join(words), "", "\tW1  w2\n"])
    assert counts.tolist() == [len(words) + 1, 1, 3]
    one = {w: token_hashes([w])[0][0] for w in set(words)}
    assert hashes[:len(words)].tolist() == [one[w] for w in words]
    assert hashes[-3:-1].tolist() == [one["w1"], one["w2"]]


def test_results_replace_columns_of_the_same_name(spark):
    docs = spark.createDataFrame([(0, "p q r", "a", 5), (1, None, "b", 6)], "doc_id long, text string, ids string, Score int")
    trie, encoded = train(docs, F.col("doc_id") == 0)
    got = score_texts(encoded, trie)
    assert got.columns == ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {0: 4, 1: 1}


def test_pairs_and_triples_seen_once_count(spark):
    docs = spark.createDataFrame([(0, "p q r"), (1, "p q r"), (2, "r q p")], "doc_id long, text string")
    trie, encoded = train(docs, F.col("doc_id") == 1)
    scores = {r.doc_id: (r.score, r.base_score) for r in score_texts(encoded, trie).collect()}
    assert scores[0][0] > scores[0][1] + 0.2 and scores[0][0] > scores[2][0] + 0.5


def test_scores_equal_a_model_in_dictionaries(spark):
    rng = random.Random(8)
    texts = [None, "", "new NEWÉ a　b"] + [" ".join(rng.choice("abcdeFG") for _ in range(rng.randrange(1, 40))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    learned = F.col("doc_id") > 9
    trie, encoded = train(docs, learned, shard_tokens=40)
    got = {r.doc_id: r for r in score_texts(encoded, trie).collect()}

    tokens = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    tokens = [[None, None, *re.findall(r"[^\x20\x09-\x0D]+", t), "</s>"] for t in tokens]
    lessons = tokens[10:]
    one = Counter(w for t in lessons for w in t[2:])
    pairs = Counter((t[k - 1], t[k]) for t in lessons for k in range(2, len(t)))
    triples = Counter((t[k - 2], t[k - 1], t[k]) for t in lessons for k in range(2, len(t)))
    total, size = sum(one.values()), len(one)

    def share(counts, context, word, lower):
        inside = {k: c for k, c in counts.items() if k[:-1] == context}
        mass = sum(inside.values())
        kept = {k: c - 0.75 for k, c in inside.items()}
        return lower if not mass else kept.get((*context, word), 0) / mass + (1 - sum(kept.values()) / mass) * lower

    for i, t in enumerate(tokens):
        base = score = 0.0
        for k in range(2, len(t)):
            plain = (one[t[k]] + 0.5) / (total + 0.5 * (size + 1))
            after_one = share(pairs, (t[k - 1],), t[k], plain)
            context = (t[k - 2], t[k - 1])
            score += math.log10(share(triples, context, t[k], after_one) if pairs[context] else after_one)
            base += math.log10(plain)
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(t) - 2, sum(w in one for w in t[2:]), total)
        assert abs(row.base_score - base) < 1e-6 and abs(row.score - score) < 0.02 + 0.001 * len(t)
    assert score_texts(train(docs.limit(0), learned)[1], trie).count() == 0
