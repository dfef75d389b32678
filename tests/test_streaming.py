"""Streams over download files equal the batch rules and survive a restart."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricewell.schemas import BAR_DOWNLOADS, BARS_RAW, STOCKS
from pricewell.streaming import downloads as streams
from pricewell.streaming.epochs import EpochTable

UTC = dt.timezone.utc
AS_OF = dt.date(2026, 3, 10)
NOW = dt.datetime(2026, 3, 10, 14, tzinfo=UTC)


def t(day, minute=0):
    return dt.datetime(2026, 3, day, 14, minute, tzinfo=UTC)


# Made-up vendor rows: two daily runs and a late range reload.
RUN1 = [
    ("b1", "AAA", "2026-03-02", "10", "11", "9", "10.5", "100", t(2)),
    ("b1", " aaa ", "2026-03-03", "10", "11", "9", "10.7", "1234.9", t(2, 1)),
    ("b1", "BBB", "2026-03-03", "20", "21", "19", "NaN", "5", t(2, 2)),
]
RUN2 = [
    ("b2", "AAA", "2026-03-03", "10", "11", "9", "10.9", "7", t(3)),
    ("b2", "AAA", "2026-03-03", "10", "11", "9", "10.9", "7", t(3)),            # exact repeat
    ("b2", "BBB", "03-03-2026", "20", "21", "19", "20.5", "5", t(3, 1)),        # unreadable date
    ("b2", "BBB", "2026-03-04T00:00:00+05:30", "20", "21", "19", "n/a", "", t(3, 2)),
]
RELOAD = [
    ("b0", "AAA", "2026-03-02", "10", "11", "9", "9.9", "1", dt.datetime(2026, 2, 1, tzinfo=UTC)),
    ("b0", "CCC", "2026-03-02", "1", "2", "1", "1.5", "3", dt.datetime(2026, 2, 1, tzinfo=UTC)),
]


def stored(spark):
    return spark.createDataFrame([
        (1, "AAA", dt.date(2026, 3, 2), Decimal(1), Decimal(2), Decimal(1), Decimal(2), 5, "feed_a", t(1), "old"),
        (2, "DDD", dt.date(2026, 3, 2), Decimal(1), Decimal(2), Decimal(1), Decimal(2), 5, "feed_a", t(1), "old"),
    ], BARS_RAW)


def stocks(spark):
    return spark.createDataFrame([
        (1, "AAA", "A", "X", "NSE", True, t(1)), (2, "BBB", "B", "X", "NSE", True, t(1)),
    ], STOCKS)


def land(spark, folder, name, rows):
    """Drop one vendor file into the landing folder, as a download run does."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    schema = pa.schema([(f.name, pa.string()) for f in BAR_DOWNLOADS.fields[:-1]] + [("fetched_at", pa.timestamp("us", tz="UTC"))])
    pq.write_table(pa.table([list(c) for c in cols], schema=schema), os.path.join(folder, f"{name}.parquet"))


def expected_state():
    """Batches applied one at a time, in order of their first fetch."""
    state = {("AAA", dt.date(2026, 3, 2)): ("1.0000", "old"), ("DDD", dt.date(2026, 3, 2)): ("2.0000", "old")}
    state[("AAA", dt.date(2026, 3, 2))] = ("9.9000", "b0")
    state[("CCC", dt.date(2026, 3, 2))] = ("1.5000", "b0")
    state[("AAA", dt.date(2026, 3, 2))] = ("10.5000", "b1")
    state[("AAA", dt.date(2026, 3, 3))] = ("10.7000", "b1")
    state[("AAA", dt.date(2026, 3, 3))] = ("10.9000", "b2")
    state[("BBB", dt.date(2026, 3, 4))] = (None, "b2")
    return state


def as_state(df):
    return {(r.symbol, r.trade_date): (None if r.close is None else str(r.close), r.batch_id) for r in df.collect()}


def logged(spark, work):
    return sorted((r.batch_id, r.symbols, r.rows_applied) for r in streams.run_log(spark, work).collect())


def test_stream_equals_batch_rules_and_sequential_order(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for name, rows in (("run1", RUN1), ("run2", RUN2), ("reload", RELOAD)):
        land(spark, landing, name, rows)
    out = streams.stream_ingest_downloads(
        spark, landing, stored(spark), stocks(spark), os.path.join(scratch, "work"), AS_OF, NOW, files_per_trigger=1
    )
    batch = streams.apply_downloads(stored(spark), spark.read.schema(BAR_DOWNLOADS).parquet(landing))
    assert as_state(out) == as_state(batch) == expected_state()


def test_stream_restart_applies_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    work = os.path.join(scratch, "work")
    land(spark, landing, "run1", RUN1)
    first = streams.stream_ingest_downloads(spark, landing, stored(spark), stocks(spark), work, AS_OF, NOW)
    assert as_state(first)[("AAA", dt.date(2026, 3, 3))] == ("10.7000", "b1")
    land(spark, landing, "run2", RUN2)
    land(spark, landing, "reload", RELOAD)
    resumed = streams.stream_ingest_downloads(spark, landing, stored(spark), stocks(spark), work, AS_OF, NOW)
    assert as_state(resumed) == expected_state()
    assert logged(spark, work) == [("b0", 2, 2), ("b1", 1, 2), ("b2", 2, 3)]


def test_latest_quotes_never_go_back_in_time(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, "run1", RUN1)
    land(spark, landing, "reload", RELOAD)
    work = os.path.join(scratch, "quotes")
    streams.streaming_latest_quotes(spark, landing, work, files_per_trigger=1)
    land(spark, landing, "run2", RUN2)
    rows = {r.symbol: (r.trade_date, str(r.close), r.batch_id)
            for r in streams.streaming_latest_quotes(spark, landing, work).collect()}
    assert rows == {
        "AAA": (dt.date(2026, 3, 3), "10.9000", "b2"),
        "CCC": (dt.date(2026, 3, 2), "1.5000", "b0"),
    }


def test_batch_monitor_counts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for name, rows in (("run1", RUN1), ("run2", RUN2)):
        land(spark, landing, name, rows)
    rows = {r.batch_id: r for r in streams.streaming_batch_monitor(spark, landing, os.path.join(scratch, "w"), 1).collect()}
    b1, b2 = rows["b1"], rows["b2"]
    assert (b1.rows_received, b1.rows_kept, b1.dropped_bad_date, b1.dropped_missing_close, b1.symbols) == (3, 2, 0, 1, 1)
    assert (b2.rows_received, b2.rows_kept, b2.dropped_bad_date, b2.dropped_missing_close, b2.symbols) == (4, 3, 1, 0, 2)


def test_a_batch_in_two_files_and_a_repeated_micro_batch_are_logged_once(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    land(spark, landing, "part1", RUN1[:1])
    land(spark, landing, "part2", RUN1[1:])
    args = (spark, landing, stored(spark), stocks(spark), work, AS_OF, NOW)
    state = as_state(streams.stream_ingest_downloads(*args, files_per_trigger=1))
    once = logged(spark, work)
    assert [row[0] for row in once] == ["b1"]
    # As after a crash between a micro-batch's writes and its commit record.
    last = max(f for f in os.listdir(f"{work}/checkpoint/commits") if f.isdigit())
    os.remove(f"{work}/checkpoint/commits/{last}")
    if os.path.exists(f"{work}/checkpoint/commits/.{last}.crc"):
        os.remove(f"{work}/checkpoint/commits/.{last}.crc")
    assert as_state(streams.stream_ingest_downloads(*args, files_per_trigger=1)) == state
    assert len(os.listdir(f"{work}/metrics")) == 3
    assert logged(spark, work) == once


@pytest.mark.parametrize("compact_every", [1, 2, 50])
def test_compaction_at_any_point_keeps_the_order_of_batches(spark, scratch, compact_every):
    """Batch ``late`` seems newer than ``mid`` until its first part arrives, after both were compacted."""
    def bar(batch, close, at):
        return (batch, "AAA", "2026-03-05", "1", "9", "1", close, "1", at)

    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    files = {"f1": [bar("mid", "6", t(6))], "f2": [bar("late", "5", t(7))],
             "f3": [("late", "BBB", "2026-03-05", "1", "9", "1", "2", "1", t(5))]}
    seen = []
    for name, rows in files.items():
        land(spark, landing, name, rows)
        out = streams.stream_ingest_downloads(spark, landing, stored(spark), stocks(spark), work, AS_OF, NOW, compact_every=compact_every)
        seen.append(as_state(out)[("AAA", dt.date(2026, 3, 5))])
    assert seen == [("6.0000", "mid"), ("5.0000", "late"), ("6.0000", "mid")]
    assert logged(spark, work) == [("late", 2, 2), ("mid", 1, 1)]


def test_compacted_tables_list_only_later_parts(spark, scratch):
    table = EpochTable(spark, f"{scratch}/t", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))
    for epoch in range(4):
        table.append(spark.createDataFrame([("a", 1)], "k string, n long"), epoch)
        table.compact(2)
    assert table.read().collect() == [("a", 4)]
    table.append(spark.createDataFrame([("a", 1)], "k string, n long"), 3)      # epoch 3 runs again
    assert table.read().collect() == [("a", 4)]
    table.append(spark.createDataFrame([("a", 1)], "k string, n long"), 4)
    assert table.read().collect() == [("a", 5)]
    assert not table.compact(2) and table.compact()


def test_micro_batches_republish_from_the_first_changed_date(spark, scratch):
    """Applied to the metrics from before, what was republished equals all metrics computed anew.

    Made-up daily bars: DAILY trades each day, RARE once in twelve days, NEW only
    since lately. The stream corrects days, adds one and makes LAST's only recent day invalid.
    """
    def bars(symbol, stock, days):
        return [(1000 * stock + n, symbol, AS_OF - dt.timedelta(n), *[Decimal(10 + n * stock % 7)] * 4, 5 + n, "feed_a", t(1), "old") for n in days]

    def download(batch, symbol, ago, close, at):
        return (batch, symbol, str(AS_OF - dt.timedelta(ago)), close, close, close, close, "9", at)

    raw = spark.createDataFrame([*bars("DAILY", 1, range(400)), *bars("RARE", 2, range(0, 800, 12)), *bars("NEW", 3, range(9)),
                                 *bars("LAST", 4, [3, *range(200, 260)]), *bars("STILL", 5, range(50))], BARS_RAW)
    listed = spark.createDataFrame([(i, s, s, "X", "NSE", True, t(1)) for i, s in enumerate(["DAILY", "RARE", "NEW", "LAST", "STILL"], 1)], STOCKS)
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    files = [
        [download("b2", "DAILY", 5, "50", t(6)), download("b2", "RARE", 24, "51", t(6)), download("b2", "LAST", 3, "n/a", t(6))],
        [download("b3", "DAILY", 5, "60", t(7)), download("b3", "NEW", 4, "61", t(7)), download("b3", "DAILY", 300, "62", t(7))],
        [download("b3", "RARE", 13, "70", t(5))],       # now b3 comes before b2, so DAILY changes too
    ]
    before = streams.metrics.stock_metrics(streams.staging.stage_daily_prices(raw, listed, AS_OF))
    for name, rows in enumerate(files):
        land(spark, landing, f"f{name}", rows)
        state = streams.stream_ingest_downloads(spark, landing, raw, listed, work, AS_OF, NOW)
        anew = streams.metrics.stock_metrics(streams.staged_from_state(state, listed, AS_OF))
        assert sorted(streams.updated_metrics(spark, before, work).collect()) == sorted(anew.collect())
    written = spark.read.parquet(*[os.path.join(work, "metrics", n) for n in os.listdir(f"{work}/metrics")])
    first = written.where("epoch = 0").groupBy("symbol").agg(F.count("trade_date").alias("n")).collect()
    assert {r.symbol: r.n for r in first} == {"DAILY": 6, "RARE": 3, "LAST": 0}


def test_many_reads_of_recent_bars_read_the_landing_table_few_times(spark, scratch):
    raw = spark.createDataFrame([(n, AS_OF - dt.timedelta(n)) for n in range(1000)], "id int, trade_date date")
    landed = streams.LandedBars(raw, f"{scratch}/landed", AS_OF)
    for ago in range(100, 900, 20):
        kept = {r.id for r in landed.since(landed.today - ago).collect()}
        assert kept >= set(range(ago + 1))
    assert len(landed.copies) == 5
    assert landed.since(landed.today - 50).count() == 101
