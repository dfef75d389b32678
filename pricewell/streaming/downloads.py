"""Structured Streaming over vendor download rows.

Three streams read the download folder with the all-text schema:

* ``stream_ingest_downloads`` applies each download batch to the landing
  table as a range load, so late corrections overwrite by key. Each
  micro-batch writes only its own rows; the state is the landing table
  merged with those rows in the order of their batches, so the result does
  not depend on where micro-batches cut the input.
* ``streaming_latest_quotes`` keeps the newest bar per symbol in Spark's
  state store.
* ``streaming_batch_monitor`` keeps running row counts per batch and symbol
  in Spark's state store and rolls them up per batch.

Each returns the final result as a DataFrame once the available input is
processed (``trigger(availableNow=True)``). Running a stream again with the
same ``work`` folder resumes from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.operators import ingest, metrics, staging
from pricewell.functions.columns import ts_lit
from pricewell.operators.tables import OHLCV, RAW_KEY, latest_per_key
from pricewell.schemas import BAR_DOWNLOADS
from pricewell.session import materialize
from pricewell.streaming.epochs import EpochTable, exists, file_system, folders
from pricewell.streaming.landed import LandedBars

STATE_COLUMNS = [*RAW_KEY, *OHLCV, "batch_id"]
START = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Micro-batches after which a stream folds the parts it wrote into one.
COMPACT_EVERY = 50

# Calendar days in which a regularly traded stock has all earlier bars that a metric needs.
CONTEXT_DAYS = 90


# ------------------------------------------------------------ batch rules

def version(first: str = "first_fetched", batch: str = "batch_id", fetched: str = "fetched_at"):
    """Order of application: batch first fetched, then batch id, then row fetched."""
    return F.struct(F.col(first).alias("b"), F.col(batch).alias("id"), F.col(fetched).alias("f"))


def start_state(raw: DataFrame) -> DataFrame:
    """The newest revision of every landed bar, versioned before any download."""
    newest = staging.dedupe_latest(raw)
    epoch = ts_lit(START)
    return newest.select(
        *STATE_COLUMNS,
        F.struct(epoch.alias("b"), F.lit("").alias("id"), epoch.alias("f")).alias("_v"),
    )


def batch_firsts(downloads: DataFrame) -> DataFrame:
    """When each batch was first fetched, by all its rows: those that are dropped count too."""
    return downloads.groupBy("batch_id").agg(F.min("fetched_at").alias("first_fetched"))


def merge_downloads(state: DataFrame, normalized: DataFrame, firsts: DataFrame) -> DataFrame:
    """Apply normalised download rows to a versioned state table.

    Per key the row with the greatest version wins: a later batch replaces
    OHLCV (even with NULL) and batch_id; within a batch the row fetched last
    wins. Exact repeats collapse. The merge is a grouped top-1, so it is
    associative: merging in one pass or in many gives the same state.
    """
    incoming = normalized.join(firsts, "batch_id", "inner").select(*STATE_COLUMNS, version().alias("_v"))
    both = state.select(*STATE_COLUMNS, "_v").unionByName(incoming)
    tie = [F.col(c).desc_nulls_last() for c in OHLCV]
    return latest_per_key(both, RAW_KEY, [F.col("_v").desc(), *tie])


def apply_downloads(raw: DataFrame, downloads: DataFrame, source: str = "feed_a") -> DataFrame:
    """The landing state after applying every download batch in order (batch form)."""
    normalized = ingest.normalize_bars(downloads, source)
    return merge_downloads(start_state(raw), normalized, batch_firsts(downloads)).select(*STATE_COLUMNS)


def touched_stocks(stocks: DataFrame, normalized: DataFrame) -> DataFrame:
    """Stocks whose exact symbol appears in the downloaded rows."""
    return stocks.join(normalized.select("symbol").distinct(), "symbol", "left_semi").select("stock_id", "symbol")


def staged_from_state(state: DataFrame, stocks: DataFrame, as_of: dt.date) -> DataFrame:
    """Staged prices of a one-row-per-key landing state."""
    bars = staging.resolve_stock_ids(state, stocks)
    return staging.valid_bars(bars, as_of).select(
        "stock_id", "symbol", "trade_date", "open", "high", "low", "close",
        F.coalesce(F.col("volume"), F.lit(0).cast("bigint")).alias("volume"),
    )


def refresh_touched_metrics(state: DataFrame, stocks: DataFrame, normalized: DataFrame, as_of: dt.date) -> DataFrame:
    """Metrics recomputed over the whole history of the touched stocks only.

    A changed close moves up to 30 later moving averages, which need 29
    earlier rows each, so a touched stock's series is recomputed entirely;
    untouched stocks are not read past the semi-join.
    """
    touched = touched_stocks(stocks, normalized).select("stock_id")
    staged = staged_from_state(state, stocks, as_of).join(touched, "stock_id", "left_semi")
    return metrics.stock_metrics(staged)


# -------------------------------------------------------------- streaming

def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream download files with the all-text schema.

    ``path`` is a folder that new files land in, or a single file, which is
    streamed from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(BAR_DOWNLOADS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    p, fs = file_system(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


def newest_per_batch(rows: DataFrame) -> DataFrame:
    """Per bar and batch the row fetched last.

    Older batches' rows stay: a batch's place in the order moves forward when
    an earlier-fetched part of it arrives late, and then they can win again.
    """
    order = [F.col("fetched_at").desc(), *[F.col(c).desc_nulls_last() for c in OHLCV]]
    return latest_per_key(rows, [*RAW_KEY, "batch_id"], order)


def applied_counts(parts: DataFrame) -> DataFrame:
    """Per batch and symbol: first fetch, rows applied and when they were last applied."""
    return parts.groupBy("batch_id", "symbol").agg(
        F.min("first_fetched").alias("first_fetched"),
        F.sum("rows_applied").alias("rows_applied"),
        F.max("applied_at").alias("applied_at"),
    )


def downloaded_rows(spark: SparkSession, work: str) -> EpochTable:
    """The normalised rows that the stream in ``work`` has applied."""
    return EpochTable(spark, f"{work}/rows", newest_per_batch)


def batch_counts(spark: SparkSession, work: str) -> EpochTable:
    """What the stream in ``work`` has applied of each batch and symbol."""
    return EpochTable(spark, f"{work}/batches", applied_counts)


def run_log(spark: SparkSession, work: str) -> DataFrame:
    """One row per applied batch, also if it came in several files or a micro-batch ran twice."""
    counts = batch_counts(spark, work).read()
    if counts is None:
        return spark.createDataFrame([], "batch_id string, run_started_at timestamp, run_ended_at timestamp, "
                                         "symbols bigint, rows_applied bigint, status string")
    return counts.groupBy("batch_id").agg(
        F.min("first_fetched").alias("run_started_at"), F.max("applied_at").alias("run_ended_at"),
        F.count_if(F.col("rows_applied") > 0).alias("symbols"), F.sum("rows_applied").alias("rows_applied"),
    ).where("rows_applied > 0").withColumn("status", F.lit("SUCCESS"))


def current_state(spark: SparkSession, raw: DataFrame, work: str, symbols: DataFrame | None = None) -> DataFrame:
    """The landing table ``raw`` with every batch applied that the stream in ``work`` has seen.

    With ``symbols`` only the bars of those symbols are read.
    """
    rows, counts = downloaded_rows(spark, work).read(), batch_counts(spark, work).read()
    if symbols is not None:
        raw = raw.join(symbols, "symbol", "left_semi")
        rows = rows.join(symbols, "symbol", "left_semi") if rows is not None else None
    if rows is None or counts is None:
        return start_state(raw).select(*STATE_COLUMNS)
    firsts = counts.groupBy("batch_id").agg(F.min("first_fetched").alias("first_fetched"))
    return merge_downloads(start_state(raw), rows, firsts).select(*STATE_COLUMNS)


def changed_stocks(rows: DataFrame, firsts: DataFrame, all_rows: DataFrame, firsts_before: DataFrame | None,
                   stocks: DataFrame) -> DataFrame:
    """Active stocks whose bars a micro-batch changes, with the first date on which it does.

    A batch moves forward in the order when an earlier-fetched part of it
    arrives late. Then its rows of earlier micro-batches count as well.
    """
    changed = rows.select(*RAW_KEY)
    if firsts_before is not None:
        before = firsts_before.groupBy("batch_id").agg(F.min("first_fetched").alias("_before"))
        moved = firsts.join(before, "batch_id").where(
            "first_fetched < _before or (_before is null and first_fetched is not null)")
        changed = changed.unionByName(all_rows.join(moved, "batch_id", "left_semi").select(*RAW_KEY))
    since = changed.groupBy("symbol").agg(F.min("trade_date").alias("changed_from"))
    return since.join(staging.active_stocks(stocks), "symbol")


def changed_metrics(spark: SparkSession, landed: LandedBars, stocks: DataFrame, work: str, changed: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """Metrics of each changed stock from its first changed date on; the earlier ones stay as they are.

    They are computed from the bars since ``CONTEXT_DAYS`` before that date.
    A stock with too few bars in that time is read entirely, if it has older
    ones. One without any bar left since its changed date gets a row without
    a trade date.
    """
    changed = materialize(changed)
    first = changed.agg(F.min(F.unix_date("changed_from"))).first()[0]
    start = F.date_sub("changed_from", CONTEXT_DAYS)
    recent = landed.since((landed.today if first is None else first) - CONTEXT_DAYS)
    since = changed.select("symbol", start.alias("_start")).distinct()
    recent = recent.join(since, "symbol").where("trade_date >= _start").select(*recent.columns)
    staged = materialize(staged_from_state(current_state(spark, recent, work, since), stocks, as_of))

    context = staged.join(changed, ["stock_id", "symbol"]).where((F.col("trade_date") < F.col("changed_from")) & (F.col("trade_date") >= start))
    enough = context.groupBy("symbol").agg(F.count_distinct("trade_date").alias("_bars")).where(F.col("_bars") >= metrics.LONG_FRAME)
    short = materialize(changed.join(enough, "symbol", "left_anti").join(landed.first_dates, "symbol")
                        .where(F.col("first_landed") < start).select("symbol").distinct())
    if not short.isEmpty():
        whole = staged_from_state(current_state(spark, landed.raw, work, short), stocks, as_of)
        staged = staged.join(short, "symbol", "left_anti").select(*whole.columns).unionByName(whole)

    fresh = metrics.stock_metrics(staged).join(changed, ["stock_id", "symbol"]).where("trade_date >= changed_from").drop("changed_from")
    return changed.join(fresh, ["stock_id", "symbol"], "left").select(*metrics.METRIC_COLUMNS, "changed_from")


def updated_metrics(spark: SparkSession, published: DataFrame, work: str) -> DataFrame:
    """The metrics table ``published`` before the stream in ``work`` began, with all that the stream changed.

    What a micro-batch wrote of a stock replaces all its older rows from the
    changed date on, so days that are no longer valid disappear.
    """
    parts = [f"{work}/metrics/{name}" for name in folders(spark, f"{work}/metrics")]
    parts = [part for part in parts if exists(spark, f"{part}/_SUCCESS")]
    old = published.select(*metrics.METRIC_COLUMNS, F.lit(-1).cast("bigint").alias("epoch"))
    if not parts:
        return old.drop("epoch")
    new = spark.read.parquet(*parts)
    starts = new.select("stock_id", F.col("changed_from").alias("trade_date"), F.col("epoch").alias("_start")).distinct()
    rows = old.unionByName(new.where("trade_date is not null").drop("changed_from")).unionByName(starts, allowMissingColumns=True)
    newest = F.max("_start").over(Window.partitionBy("stock_id").orderBy("trade_date"))
    current = rows.withColumn("_newest", newest).where("epoch >= coalesce(_newest, -1)")
    return current.select(*metrics.METRIC_COLUMNS).dropDuplicates(["stock_id", "trade_date"])


def stream_ingest_downloads(spark: SparkSession, source_path: str, raw: DataFrame, stocks: DataFrame,
                            work: str, as_of: dt.date, now: dt.datetime, source: str = "feed_a",
                            files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Apply streamed download batches to the landing table; return the final state.

    Each micro-batch writes its normalised rows, what it applied of each
    batch (see ``run_log``) and the metrics of the stocks it touched from
    their first changed date on (see ``updated_metrics``), all under ``work``.
    It reads the bars since shortly before that date, from a copy that the
    micro-batches share, not the whole landing table. The checkpoint makes a restart
    continue after the last committed micro-batch; one that runs again
    replaces what it wrote before. After ``compact_every`` micro-batches
    their parts are folded into one.
    """
    written, counts = downloaded_rows(spark, work), batch_counts(spark, work)
    landed = LandedBars(raw, f"{work}/landed", as_of)

    def apply(batch: DataFrame, epoch: int) -> None:
        before = counts.read(before=epoch)
        normalized = ingest.normalize_bars(batch, source).select(*STATE_COLUMNS, "fetched_at")
        rows = written.append(normalized, epoch)
        applied = counts.append(ingest.tag_downloads(batch).groupBy("batch_id", ingest.vendor_symbol("ticker").alias("symbol")).agg(
            F.min("fetched_at").alias("first_fetched"), F.count_if(F.col("drop_reason").isNull()).alias("rows_applied"),
            ts_lit(now).alias("applied_at"),
        ), epoch)
        firsts = applied.groupBy("batch_id").agg(F.min("first_fetched").alias("first_fetched"))
        changed = changed_stocks(rows, firsts, written.read(), before, stocks)
        fresh = changed_metrics(spark, landed, stocks, work, changed, as_of).withColumn("epoch", F.lit(epoch).cast("bigint"))
        fresh.write.parquet(f"{work}/metrics/epoch-{epoch:012d}-{uuid.uuid4().hex}")
        written.compact(compact_every)
        counts.compact(compact_every)

    query = (
        read_stream(spark, source_path, files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_state(spark, raw, work)


def write_updates(updates: DataFrame, table: EpochTable, work: str, compact_every: int) -> DataFrame | None:
    """Run a stream of updated state rows into ``table``; return the table after the input."""
    def merge(batch: DataFrame, epoch: int) -> None:
        table.append(batch.withColumn("_epoch", F.lit(epoch).cast("bigint")), epoch)
        table.compact(compact_every)

    query = (
        updates.writeStream.outputMode("update").foreachBatch(merge)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return table.read()


def streaming_latest_quotes(spark: SparkSession, source_path: str, work: str, source: str = "feed_a",
                            files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Continuously maintained newest bar per symbol; returns the table after the input.

    The per-symbol maximum of (trade_date, fetched_at, batch_id) lives in
    Spark's checkpointed state store, so a late row for an older date never
    replaces a newer one and the state survives a restart. Each trigger
    writes only the symbols it updated; a symbol's newest update counts.
    """
    rows = ingest.normalize_bars(read_stream(spark, source_path, files_per_trigger), source).where(F.col("close").isNotNull())
    best = rows.groupBy("symbol").agg(
        F.max(F.struct("trade_date", "fetched_at", "batch_id", "close")).alias("q")
    )
    table = EpochTable(spark, f"{work}/quotes", lambda updates: latest_per_key(updates, ["symbol"], [F.col("_epoch").desc()]))
    quotes = write_updates(best, table, work, compact_every)
    if quotes is None:
        return spark.createDataFrame([], "symbol string, trade_date date, close decimal(14,4), fetched_at timestamp, batch_id string")
    return quotes.select("symbol", "q.trade_date", "q.close", "q.fetched_at", "q.batch_id")


def streaming_batch_monitor(spark: SparkSession, source_path: str, work: str,
                            files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Running per-batch counts of rows received, kept and dropped, and symbols seen.

    Counters are kept per (batch, symbol) in Spark's state store, so no
    state row grows with the rows of a batch. Each trigger writes only the
    counters it updated; the roll-up takes each counter's newest value.
    """
    tagged = ingest.tag_downloads(read_stream(spark, source_path, files_per_trigger))
    reason = F.col("drop_reason")
    counters = tagged.groupBy("batch_id", ingest.vendor_symbol("ticker").alias("symbol")).agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(reason.isNull()).alias("rows_kept"),
        F.count_if(reason == "bad_date").alias("dropped_bad_date"),
        F.count_if(reason == "missing_close").alias("dropped_missing_close"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    table = EpochTable(spark, f"{work}/counters",
                       lambda updates: latest_per_key(updates, ["batch_id", "symbol"], [F.col("_epoch").desc()]))
    counters_now = write_updates(counters, table, work, compact_every)
    if counters_now is None:
        return spark.createDataFrame(
            [], "batch_id string, rows_received bigint, rows_kept bigint, dropped_bad_date bigint, "
                "dropped_missing_close bigint, symbols bigint, last_fetched_at timestamp"
        )
    return counters_now.groupBy("batch_id").agg(
        F.sum("rows_received").cast("bigint").alias("rows_received"),
        F.sum("rows_kept").cast("bigint").alias("rows_kept"),
        F.sum("dropped_bad_date").cast("bigint").alias("dropped_bad_date"),
        F.sum("dropped_missing_close").cast("bigint").alias("dropped_missing_close"),
        F.count_if(F.col("rows_kept") > 0).cast("bigint").alias("symbols"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )
