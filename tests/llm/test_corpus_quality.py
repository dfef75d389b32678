"""Quality classifier and quality rules on small texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewell.llm.quality_model import FactorisationMachine, document_features, fit_quality_model, score_documents
from pricewell.llm.text_rules import fit_text_rules, judge_texts, repeated_words, text_statistics

DOCS = "doc_id long, text string, n_chars long, score string"


def corpus(spark, n=400):
    """Plain sentences, and every fourth document with symbols after its words."""
    rng, rows, labels = random.Random(3), [], []
    words = ["river", "stone", "green", "walk", "paper", "light", "seven", "table", "cloud", "north", "quiet", "open"]
    for i in range(n):
        bad = i % 4 == 0
        text = " ".join(rng.choice(words) + str(rng.randrange(99)) + ("***" if bad else "") for _ in range(60))
        rows.append((i, text, len(text), "clash"))
        labels.append((i, int(not bad), 0))
    rows += [(n, None, None, None), (n + 1, "", 0, None), (None, "word " * 50_000, 7, None), (1, rows[1][1], None, None)]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifier_separates_held_out_documents(spark):
    docs, labels = corpus(spark)
    model = fit_quality_model(docs, labels, usable=F.col("doc_id") < 300)
    rows = score_documents(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id is not None and 300 <= r.doc_id < 400]
    assert sum(r.predicted == int(r.doc_id % 4 != 0) for r in held_out) >= 98


def test_pair_sum_equals_all_pairs():
    model = FactorisationMachine()
    ids, values = document_features("a b b c", None)
    vectors = model.table[ids, 1:] * values[:, None]
    pairs = sum(vectors[i] @ vectors[j] for i in range(len(ids)) for j in range(i))
    (score,) = model.scores([(ids, values)])
    assert score == pytest.approx(1 / (1 + np.exp(-pairs)), rel=1e-4)


def test_repeated_words_equal_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        words = [bytes([97 + rng.randrange(rng.choice([2, 3, 9]))]) for _ in range(rng.randrange(60))]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        assert repeated_words(words) == len(covered)


def test_statistics_count_as_defined():
    counts, _ = text_statistics("é a*|\n \n\na*|\né a*|　x\né a*|")
    assert counts == [7, 17, 8, 1, 0]
    assert text_statistics(None)[0] == [0, 0, 0, 0, 0]


def test_rules_reject_anomalies_and_keep_the_rest(spark):
    docs, labels = corpus(spark)
    rows = judge_texts(docs, fit_text_rules(docs, labels)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is not None and r.doc_id < 400:
            assert r.kept == (r.doc_id % 4 != 0)
        else:
            assert r.base_failed and not r.kept
    assert judge_texts(docs.limit(0), fit_text_rules(docs, labels.limit(0))).count() == 0


def test_rules_learn_from_every_labelled_document(spark):
    """The anomalous documents are the last ones by a hash of their id, beyond any first 12,000."""
    ids = spark.range(13_000).orderBy(F.xxhash64("id")).toPandas()["id"].tolist()
    bad = spark.createDataFrame([(i,) for i in ids[-500:]], "id long").withColumn("bad", F.lit("***"))
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda k: F.concat(F.hex(F.xxhash64("id", k) % 5000), F.coalesce("bad", F.lit("")))), " ")
    docs = spark.range(13_000).join(bad, "id", "left").select(F.col("id").alias("doc_id"), words.alias("text"), F.col("bad").isNull().alias("good"))
    rules = fit_text_rules(docs, docs.select("doc_id", F.col("good").cast("int").alias("quality")))
    assert judge_texts(docs, rules).where("kept != good").count() == 0
