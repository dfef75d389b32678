"""Near duplicates, reply trees, vector search and source mixing against plain versions."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from pricewell.llm.bag_minhash import signatures, similarity, word_runs
from pricewell.llm.chat_trees import conversation_digests, escape, format_paths, messages_of_turns, parse, reply_paths, unescape
from pricewell.llm.components import connected_components
from pricewell.llm.mixing import mix_sources, source_rates
from pricewell.llm.near_duplicates import duplicate_classes, without_duplicates
from pricewell.llm.vector_search import NO_BOUND, best_matches, top_matches, whole_vectors


def plain_components(pairs):
    root = {x: x for pair in pairs for x in pair}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(-5, 159), (7, 7), (300, 301), (301, 300)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == plain_components(pairs) and len(got) == len(plain_components(pairs))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    pairs = []
    for _ in range(150):
        runs = np.sort(rng.integers(0, 2**63, 60).astype(np.uint64))
        a = rng.integers(1, 6, 60)
        pairs.append(((runs, a), (runs, np.where(rng.random(60) < 0.5, a, rng.integers(1, 9, 60)))))
    alike = (signatures([a for a, _ in pairs]) == signatures([b for _, b in pairs])).mean(axis=1)
    assert abs((alike - [similarity(a, b) for a, b in pairs]).mean()) < 0.012


def near_copies():
    """Groups of texts that differ from a common one in a few words, plus odd rows; made up for the test."""
    rng, rows = random.Random(5), [(900, None), (901, ""), (902, "three short words"), (903, "three short WORDS")]
    for group in range(8):
        base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(6)):
                words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    return rows + rows[10:14]


def test_duplicate_classes_equal_all_pairs(spark):
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("class_id", F.lit("clash"))
    runs = [word_runs(text) for _, text in rows]
    pairs = [(i, i) for i in range(len(rows))] + [
        (i, j) for i in range(len(rows)) for j in range(i) if similarity(runs[i], runs[j]) >= 0.8]
    roots, classes = plain_components(pairs), {}
    for i, root in roots.items():
        classes[root] = min(classes.get(root, 10**9), rows[i][0])
    expected = {rows[i][0]: classes[root] for i, root in roots.items()}
    for size in (4000, 3):
        got = duplicate_classes(docs, block_texts=size).collect()
        assert len(got) == len(rows) and {r.doc_id: r.class_id for r in got} == expected
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_large_groups_of_siblings_are_searched_in_full(spark):
    # Made-up edits of one absent text: nearly all pairs lie just below 0.8, a few just above.
    rng = random.Random(3)
    base, texts = [f"w{k}" for k in range(400)], []
    for _ in range(300):
        words = list(base)
        for k in rng.sample(range(400), 6):
            words[k] = f"x{rng.randrange(10**9)}"
        texts.append(words)
    runs = [word_runs(" ".join(words)) for words in texts]
    links = [(i, j) for i in range(300) for j in range(i) if similarity(runs[i], runs[j]) >= 0.8]
    expected = {i: i for i in range(300)} | plain_components(links)
    assert 5 < len(set(expected.values())) < 295
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in duplicate_classes(docs).collect()} == expected


def test_null_and_repeated_ids_keep_every_text(spark):
    # Made-up texts: two near copies without ids, others that share an id, and texts without words.
    long = [f"w{k}" for k in range(200)]
    near = [" ".join(long), " ".join([*long[:-1], "other"])]
    rows = [(None, near[0]), (None, near[1]), (None, near[1]), (None, "one of its own"), (7, "first text of seven"), (7, "second text of seven"),
            (7, "second text of seven"), (None, ""), (None, None), (8, " \t"), (8, " \t"), (9, "\u00a0")]
    kept = [tuple(r) for r in without_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sum(text in near for _, text in kept) == 1
    assert sorted(map(repr, (r for r in kept if r[1] not in near))) == sorted(map(repr, [*rows[3:6], *rows[7:10], rows[11]]))


def test_reply_paths_rank_and_skip_cycles(spark):
    # Made-up threads: a fork, a lost parent and a cycle.
    rows = [(1, 1, None, 1.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 9.0), (1, 5, 3, 0.0), (1, 6, 5, None), (2, 9, 8, 1.0),
            (3, 1, 2, 1.0), (3, 2, 1, 1.0), (1, 4, 2, 9.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, score double")
    got = sorted(tuple(r) for r in reply_paths(messages, 2).select("tree_id", "branch", "depth", "message_id").collect())
    assert got == [(1, 1, 1, 1), (1, 1, 2, 2), (1, 1, 3, 4), (1, 2, 1, 1), (1, 2, 2, 3), (1, 2, 3, 5), (1, 2, 4, 6), (2, 1, 1, 9)]


def test_formatted_turns_read_back(spark):
    # Made-up turns that quote the template's own markers.
    texts = ["<|end|>\n<|start|>user<|text|>", "\\<\\|", None, "plain <", "| \\"]
    turns = [(conv, turn, "assistant" if turn % 2 else "user", texts[(conv + turn) % 5]) for conv in range(5) for turn in range(9)]
    formatted = format_paths(messages_of_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    for row in formatted.collect():
        expected = [(role, text or "") for conv, _, role, text in turns if conv == row.tree_id]
        assert list(parse(row.text)) == expected
        assert [unescape(row.text[s.start:s.end]) for s in row.loss] == [text for role, text in expected if role == "assistant"]
    digests = conversation_digests(formatted).collect()
    assert len(digests) == 5 and all(r.n_turns == 9 for r in digests)
    assert all(unescape(escape(text)) == text for text in texts if text)


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = [(int(i), rng.normal(0, 0.5, 8).round(1).tolist()) for i in range(600)]
    rows += [(20, rows[20][1]), (601, None), (602, [None] * 8), (603, [float("nan")] * 8), (None, rows[3][1])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    kept = [(r.vec_id, np.array(r.vector)) for r in vectors.collect()]
    assert len(kept) == 602
    expected = []
    for i, (query, q) in enumerate(kept):
        if query is not None and query % 20 == 0:
            scores = sorted((-int(q @ v), 10**9 if vec_id is None else vec_id) for j, (vec_id, v) in enumerate(kept) if j != i)
            expected += [(query, rank, -s) for rank, (s, _) in enumerate(scores[:7], 1)]
    for shard, block in ((10_000, 10_000), (150, 10)):
        got = top_matches(vectors, F.col("vec_id") % 20 == 0, 7, shard, block).select("query_id", "rank", "score").collect()
        assert sorted(map(tuple, got)) == sorted(expected)


def test_mix_reaches_target_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 50 > 0, "large").otherwise(F.lit(None)).alias("source"),
        F.lit("x" * 10).alias("text"), F.lit(1).alias("copies"))
    weights = spark.createDataFrame([("large", 1.0), (None, 3.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    assert abs(counts["large"] - 1500) < 150 and abs(counts[None] - 4500) < 250
    copies = [r["count"] for r in mixed.where("source is null").groupBy("doc_id").count().collect()]
    assert 0.6 < np.var(copies) / np.mean(copies) < 1.5
    assert {r.source: round(r.rate, 2) for r in source_rates(docs, weights).collect()} == {"large": 0.26, None: 37.5}
    assert mix_sources(docs.limit(0)).count() == 0


def test_scores_of_huge_numbers_are_exact():
    rng = np.random.default_rng(6)
    for largest in (3, 2**26, 2**30):
        points = rng.integers(-largest, largest + 1, (300, 5))
        points[100:160] = points[5]  # ties
        ids, own = rng.integers(0, 200, 300), np.arange(40)
        found = best_matches(points, ids, points[:40], own, np.full(40, NO_BOUND), 7, 16)
        expected = []
        for q in range(40):
            scores = [sum(int(a) * int(b) for a, b in zip(points[q], point)) for point in points]
            ranked = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], ids[i], i))
            expected += [(q, i, scores[i]) for i in ranked[:7]]
        assert list(zip(*[part.tolist() for part in found])) == expected
