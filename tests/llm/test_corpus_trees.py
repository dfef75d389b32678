"""Conversation prefixes, collocations and URL templates against plain versions, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from pricewell.llm.collocations import collocations, word_slices
from pricewell.llm.prefix_trie import prefix_trie
from pricewell.llm.url_templates import UrlRule, judge_urls

TURNS = "conv_id long, turn long, role string, text string, depth string, n_convs int"


def plain_trie(rows, lone=()):
    """The trie's rows, from every prefix of every conversation."""
    turns = defaultdict(list, {c: [] for c in lone})
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(t)] for c, t in turns.items()}
    members = defaultdict(list)
    for c in sorted(paths):
        for d in range(len(paths[c]) + 1):
            members[tuple(paths[c][:d])].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    ends = lambda path, own: hashlib.sha256(",".join(str(c) for c in own if len(paths[c]) == len(path)).encode()).hexdigest()
    return {(own[0], len(path), members[path[:-1]][0] if path else None, len(own), children[path], leaves[path], saved[path], ends(path, own))
            for path, own in members.items()}


@pytest.mark.parametrize("hot_rows", [10**6, 20])
def test_prefix_trie(spark, hot_rows):
    rng = random.Random(4)
    # Made-up turns of few kinds, so that prefixes are shared; some conversations take several rows of turn columns.
    rows = [(c, turn, rng.choice(["user", None]), rng.choice(["é", "é", "", None]), "x", 1)
            for c in range(-20, 60) for turn in range(rng.choice([1, 2, 3, 9, 17]))]
    rows += [(c, turn, "user", "same", "x", 1) for c in (100, 101, 102) for turn in range(30)]
    rows += [(None, 0, "user", "lost", "x", 1), (103, None, "user", "first", "x", 1), (103, 0, "user", "next", "x", 1), (100, 29, "user", "same", "x", 1)]
    lone = [0, 500, 501]
    got = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in lone], "conv_id long"), hot_rows).collect()
    assert {tuple(r) for r in got} == plain_trie(rows, lone) and len(got) == len(plain_trie(rows, lone))


def test_prefix_trie_without_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def plain_collocations(rows, least, top):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts, sizes, out = defaultdict(Counter), Counter(), set()
    for lang, text, *_ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= a}
        scored = []
        for p in found.keys() - inner:
            score, k = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, l, r, sizes[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("budget", [10**6, 150])
def test_collocations(spark, budget):
    rng = random.Random(5)
    words = ["the", "The", "of", "a\x1cb", "ÉA", "x y", "rare", "end."]
    text = lambda n: "".join(rng.choice(words[:rng.randint(1, 8)]) + rng.choice([" ", " ", "\t", "  ", ", ", "\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "de", None]), text(rng.randint(0, 60)), 1, "x") for _ in range(150)]
    rows += [("en", None, 1, "x"), ("en", "", 1, "x"), ("xx", "...", 1, "x"), ("en", text(5000), 1, "x")] + rows[:3]
    docs = spark.createDataFrame(rows, "lang string, text string, n int, phrase string")
    got = collocations(docs, 5, 40, budget).collect()
    assert {tuple(r) for r in got} == plain_collocations(rows, 5, 40) and len(got) > 80


def test_collocations_without_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_long_texts_are_cut_between_words():
    text = "ab cd. ef" * 500 + " " + "z" * 300 + " end"
    whole = [w for s in word_slices(iter([text]), 10**6) for w in s]
    assert [w for s in word_slices(iter([text]), 64) for w in s] == whole


def test_rules_come_first_and_the_longest_wins(spark):
    rules = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/")]
    urls = ["http://WWW.Example.com/en/1?q=/x", "https://m.example.com/en/2#top", "http://example.com/de", "http://notexample.com/en/", "x", None,
            "http://a.org", "http://a.org?u=http://b.com/"]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id long, url string, good boolean, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("m.example.com", "/en/2", "example.com/en/", "block"),
        ("example.com", "/de", "com/", "allow"), ("notexample.com", "/en/", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.org", "", None, "allow"), ("a.org", "", None, "allow")]


def test_bad_branches_are_told_apart_and_similar_ones_merged(spark):
    rows = [(n, f"http://a.org/{part}/{n}.html", None if n % 3 == 0 else part != "bets") for part in ("en", "de", "bets") for n in range(120)]
    rows += [(n, "http://b.org/en/1", True) for n in range(3)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, good boolean"), []).collect()
    assert {(r.template, r.verdict) for r in found if "/bets/" in r.path} == {("/bets/#.html", "block")}
    assert {r.verdict for r in found if "/bets/" not in r.path} == {"allow"} and len(found) == len(rows)


def test_urls_without_rows(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, good boolean"), []).count() == 0
