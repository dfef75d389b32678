"""Order-dependent jobs against plain sequential simulations on small built tables.

The Spark versions compute the outcome of a whole sequence at once; these
tests replay the same sequence one step at a time in Python.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pricewell.operators import tables
from pricewell.plans.replay import replay_load_history
from pricewell.schemas import BARS_RAW, STOCKS, WATCH_ENTRIES, WATCH_REQUESTS

UTC = dt.timezone.utc
D = Decimal


def make_stocks(spark):
    now = dt.datetime(2020, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([
        (1, "AAA", "A Ltd", "X", "NSE", True, now),
        (2, "BBB", "B Ltd", None, "NSE", True, now),
        (3, "CCC", "C Ltd", "X", "NSE", False, now),
    ], STOCKS)


def make_landings(seed: int):
    """Random landings: revisions, bad values, late and future bars, tied times and copies."""
    rnd = random.Random(seed)
    rows, next_id = [], 1
    base = dt.datetime(2025, 1, 1, 14, tzinfo=UTC)
    for b in range(12):
        batch = f"b{b:02d}"
        t0 = base + dt.timedelta(days=b, minutes=rnd.choice([0, 0, 5]))
        for _ in range(rnd.randint(2, 6)):
            sym = rnd.choice(["AAA", "BBB", "CCC", "ZZZ", "aaa"])
            day = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randint(-3, 16))
            c = D(rnd.randint(90, 110))
            o, h, l = c, c + 2, c - 2
            kind = rnd.random()
            if kind < 0.2:
                h = l - 1          # broken range
            elif kind < 0.3:
                c = None           # missing close
            t = t0 + dt.timedelta(seconds=rnd.choice([0, 0, 30]))
            row = (next_id, sym, day, o, h, l, c, rnd.choice([None, 10, 20]), "feed_a", t, batch)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)   # exact copy
            next_id += 1
    return rows


def brute_replay(rows, stocks_rows):
    active = {s[1]: s[0] for s in stocks_rows if s[5]}
    batches = {}
    for r in rows:
        batches.setdefault(r[10], []).append(r)
    order = sorted(batches, key=lambda b: (min(x[9] for x in batches[b]), b))
    seen, published = [], {}
    for b in order:
        seen.extend(batches[b])
        as_of = min(x[9] for x in batches[b]).astimezone(UTC).date()
        newest = {}
        for r in seen:
            k = (r[1], r[2])
            if k not in newest or (r[9], r[0]) > (newest[k][9], newest[k][0]):
                newest[k] = r
        for (sym, day), r in newest.items():
            o, h, l, c = r[3:7]
            if sym not in active or None in (o, h, l, c):
                continue
            if min(o, h, l, c) <= 0 or h < l or not (l <= o <= h) or not (l <= c <= h) or day > as_of:
                continue
            published[(active[sym], day)] = (o, h, l, c, r[7] or 0)
    return published


def test_replay_matches_sequential_publishing(spark):
    stocks = make_stocks(spark)
    stock_rows = [tuple(r) for r in stocks.collect()]
    for seed in range(6):
        rows = make_landings(seed)
        raw = spark.createDataFrame(rows, BARS_RAW)
        expected = brute_replay(rows, stock_rows)
        for hot_rows in (10**6, 1):   # the second run splits every bar key across tasks
            got = {(r.stock_id, r.trade_date): (r.open, r.high, r.low, r.close, r.volume)
                   for r in replay_load_history(raw, stocks, hot_rows=hot_rows).collect()}
            assert got == expected, (seed, hot_rows)


# ---------------------------------------------------------------- watchlist

def brute_watch(entries, requests, symbols):
    state = {(u, s): a for u, s, a in entries}
    outcomes = {}
    for seq, user, action, text, at in sorted(requests):
        sid = symbols.get(text.strip().upper() if text.strip().isascii() else text.strip())
        if sid is None:
            outcomes[seq] = "unknown"
            continue
        key = (user, sid)
        if action == "add":
            outcomes[seq] = "already_present" if key in state else "added"
            state.setdefault(key, at)
        else:
            outcomes[seq] = "removed" if key in state else "not_found"
            state.pop(key, None)
    return state, outcomes


def test_watch_requests_match_sequential_application(spark):
    stocks = make_stocks(spark)
    symbols = {"AAA": 1, "BBB": 2, "CCC": 3}
    rnd = random.Random(7)
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    entries = [(1, 1, t), (2, 3, t), (3, 2, t)]
    texts = ["AAA", " aaa\t", "bbb", "CCC ", "", "ZZZ", "AAA．"]   # made-up typed symbols, odd ones included
    requests = [
        (i, rnd.randint(1, 3), rnd.choice(["add", "remove"]), rnd.choice(texts), t + dt.timedelta(minutes=i))
        for i in range(1, 60)
    ]
    watch = spark.createDataFrame(entries + entries[:1], WATCH_ENTRIES)   # one copied entry
    reqs = spark.createDataFrame(requests, WATCH_REQUESTS)
    next_watch, report = tables.apply_watch_requests(watch, reqs, stocks)
    state, outcomes = brute_watch(entries, requests, symbols)
    assert {(r.user_id, r.stock_id): r.added_on.astimezone(UTC) for r in next_watch.collect()} == state
    assert {r.request_seq: r.outcome for r in report.collect()} == outcomes


# ------------------------------------------------------------------- upsert

def test_raw_upsert_is_idempotent_and_numbers_new_keys(spark):
    now = dt.datetime(2026, 3, 10, 14, tzinfo=UTC)
    target = spark.createDataFrame([
        (5, "AAA", dt.date(2026, 3, 2), D(1), D(2), D(1), D(2), 10, "feed_b", now - dt.timedelta(days=5), "old"),
        (9, "BBB", dt.date(2026, 3, 2), D(1), D(2), D(1), D(2), 10, "feed_b", now - dt.timedelta(days=5), "old"),
    ], BARS_RAW)
    fetched = now - dt.timedelta(hours=1)
    batch = spark.createDataFrame([
        ("AAA", dt.date(2026, 3, 2), D(3), D(4), D(3), None, None, "feed_a", "new", fetched),
        ("AAA", dt.date(2026, 3, 2), D(9), D(9), D(9), D(9), 1, "feed_a", "new", fetched - dt.timedelta(minutes=1)),
        ("AAA", dt.date(2026, 3, 3), D(3), D(4), D(3), D(4), 7, "feed_a", "new", fetched),
        ("CCC", dt.date(2026, 3, 3), D(3), D(4), D(3), D(4), 7, "feed_a", "new", fetched),
    ], "symbol string, trade_date date, open decimal(14,4), high decimal(14,4), low decimal(14,4), "
       "close decimal(14,4), volume bigint, source string, batch_id string, fetched_at timestamp")
    once = tables.upsert_raw_prices(target, batch, now)
    twice = tables.upsert_raw_prices(once, batch, now)
    rows = {(r.symbol, r.trade_date): r for r in once.collect()}
    assert len(rows) == 4
    kept = rows[("AAA", dt.date(2026, 3, 2))]
    assert (kept.id, kept.source, kept.close, kept.volume, kept.batch_id) == (5, "feed_b", None, None, "new")
    assert rows[("BBB", dt.date(2026, 3, 2))].batch_id == "old"
    new_ids = sorted(r.id for r in rows.values() if r.batch_id == "new" and r.source == "feed_a")
    assert new_ids == [10, 11]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, tables.upsert_raw_prices(target, batch.limit(0), now).collect())) == sorted(map(tuple, target.collect()))


def test_publish_never_deletes(spark):
    now = dt.datetime(2026, 3, 10, 14, tzinfo=UTC)
    old = spark.createDataFrame([(1, dt.date(2026, 3, 1), D(1), D(1), D(1), D(1), 5, now)],
                                "stock_id long, trade_date date, open decimal(14,4), high decimal(14,4), low decimal(14,4), close decimal(14,4), volume long, loaded_at timestamp")
    staged = spark.createDataFrame([(1, dt.date(2026, 3, 2), D(2), D(2), D(2), D(2), 6)],
                                   "stock_id long, trade_date date, open decimal(14,4), high decimal(14,4), low decimal(14,4), close decimal(14,4), volume long")
    out = tables.publish_daily_prices(old, staged, now)
    assert sorted(r.trade_date.day for r in out.collect()) == [1, 2]


def test_previous_row_is_the_same_for_hot_keys(spark):
    from pyspark.sql import functions as F

    from pricewell.functions.ordering import find_hot_keys, with_previous

    rnd = random.Random(3)
    rows = [(k, rnd.randint(0, 10**6), i, rnd.choice([None, 1, 2])) for i in range(3000) for k in [rnd.choice("aab")]]
    df = spark.createDataFrame(rows, "k string, t long, i long, v long")
    hot = find_hot_keys(df, ["k"], 100)
    assert hot is not None and hot.count() == 2
    plain = {tuple(r) for r in with_previous(df, ["k"], ["t", "i"], ["v", "i"]).collect()}
    split = {tuple(r) for r in with_previous(df, ["k"], ["t", "i"], ["v", "i"], hot).collect()}
    assert plain == split
    firsts = with_previous(df, ["k"], ["t", "i"], ["i"], hot).where(F.col("prev_i").isNull()).count()
    assert firsts == 2
    back = {tuple(r) for r in with_previous(df, ["k"], ["t", "i"], ["i"], hot, prefix="next_", descending=True).collect()}
    assert back == {tuple(r) for r in with_previous(df, ["k"], ["t", "i"], ["i"], None, prefix="next_", descending=True).collect()}


def test_replay_of_the_bundled_history_matches_sequential_publishing(spark, data_dir):
    from pricewell.sources.tables import Warehouse

    wh = Warehouse(spark, str(data_dir / "sf0.001"))
    rows = [tuple(r) for r in wh.bars_raw.collect()]
    stock_rows = [tuple(r) for r in wh.stocks.collect()]
    got = {(r.stock_id, r.trade_date): (r.open, r.high, r.low, r.close, r.volume)
           for r in replay_load_history(wh.bars_raw, wh.stocks).collect()}
    assert got == brute_replay(rows, stock_rows)


def test_replay_moves_each_bar_to_its_key_once(spark, data_dir):
    from pricewell.sources.tables import Warehouse

    wh = Warehouse(spark, str(data_dir / "sf0.001"))
    plan = replay_load_history(wh.bars_raw, wh.stocks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(symbol") == 1
