"""Data-quality rules, schema tests and declared table constraints.

Every rule yields one ``failed_records`` count and passes at zero. Row rules
over the same table are fused into a single aggregate, so the gate reads each
table once however many rules it has. Comparisons with NULL are not failures:
only a TRUE predicate is counted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "ERROR"
WARN = "WARN"
PRICES_TARGET = "warehouse.daily_prices"
METRICS_TARGET = "warehouse.stock_metrics"


class QualityGateError(RuntimeError):
    """Raised after logging when an ERROR rule failed."""

    def __init__(self, failed: list[str]):
        super().__init__("quality gate failed: " + ", ".join(failed))
        self.failed = failed


class ConstraintViolation(RuntimeError):
    """Raised before a write when a declared table rule is broken."""


@dataclass(frozen=True)
class Rule:
    name: str
    target: str
    severity: str
    description: str


# The gate's rules in the order they run and are logged.
RULES = (
    Rule("warehouse_not_empty", PRICES_TARGET, ERROR, "the staged price table has rows"),
    Rule("metrics_not_empty", METRICS_TARGET, ERROR, "the metrics table has rows"),
    Rule("no_duplicate_prices", PRICES_TARGET, ERROR, "no bar key is landed more than once"),
    Rule("no_null_close", PRICES_TARGET, ERROR, "no newest bar has a NULL close"),
    Rule("prices_positive", PRICES_TARGET, ERROR, "no newest bar has a price at or below zero"),
    Rule("high_low_consistent", PRICES_TARGET, ERROR, "open and close lie inside [low, high]"),
    Rule("no_future_dates", PRICES_TARGET, ERROR, "no newest bar is dated after today"),
    Rule("orphan_prices", PRICES_TARGET, ERROR, "every newest bar's symbol is a stock"),
    Rule("extreme_daily_move", METRICS_TARGET, WARN, "no daily return beyond the extreme move"),
    Rule("data_freshness", PRICES_TARGET, WARN, "the newest staged date is recent"),
)


def count_true(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False))).cast("bigint")


def rule_row(df: DataFrame, name: str, failed: Column) -> DataFrame:
    """One-row result of a rule: check_name, failed_records, passed."""
    return df.agg(failed.cast("bigint").alias("failed_records")).select(
        F.lit(name).alias("check_name"), "failed_records", (F.col("failed_records") == 0).alias("passed")
    )


def empty_flag() -> Column:
    """1 when the aggregated rows are none, else 0."""
    return F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)


def warehouse_not_empty(staged: DataFrame) -> DataFrame:
    """1 when the staged price table has no rows; reads at most one row."""
    return rule_row(staged.limit(1), "warehouse_not_empty", empty_flag())


def metrics_not_empty(metrics: DataFrame) -> DataFrame:
    """1 when the metrics table has no rows; reads at most one row."""
    return rule_row(metrics.limit(1), "metrics_not_empty", empty_flag())


def duplicated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of distinct key combinations having two or more rows (NULL equals NULL)."""
    return df.groupBy(*keys).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def no_duplicate_prices(raw: DataFrame) -> DataFrame:
    """Keys of the landing table with two or more rows, copies counted as rows."""
    return duplicated_keys(raw, ["symbol", "trade_date"]).select(
        F.lit("no_duplicate_prices").alias("check_name"),
        F.col("n").alias("failed_records"),
        (F.col("n") == 0).alias("passed"),
    )


def price_predicates(as_of: dt.date | Column) -> dict[str, Column]:
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    return {
        "no_null_close": c.isNull(),
        "prices_positive": (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0),
        "high_low_consistent": (h < l) | (o < l) | (o > h) | (c < l) | (c > h),
        "no_future_dates": F.col("trade_date") > F.lit(as_of),
    }


def newest_bar_rules(newest: DataFrame, as_of: dt.date, names: tuple[str, ...] | None = None) -> DataFrame:
    """The row rules over the newest landed bars, fused into one aggregate."""
    preds = price_predicates(as_of)
    names = names or tuple(preds)
    counts = newest.agg(*[count_true(preds[n]).alias(n) for n in names])
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (check_name, failed_records)").withColumn(
        "passed", F.col("failed_records") == 0
    )


def no_null_close(newest: DataFrame) -> DataFrame:
    return newest_bar_rules(newest, dt.date.max, ("no_null_close",))


def prices_positive(newest: DataFrame) -> DataFrame:
    return newest_bar_rules(newest, dt.date.max, ("prices_positive",))


def high_low_consistent(newest: DataFrame) -> DataFrame:
    return newest_bar_rules(newest, dt.date.max, ("high_low_consistent",))


def no_future_dates(newest: DataFrame, as_of: dt.date) -> DataFrame:
    return newest_bar_rules(newest, as_of, ("no_future_dates",))


def orphan_prices(newest: DataFrame, stocks: DataFrame) -> DataFrame:
    """Newest bars whose exact symbol is no stock's, active or not."""
    orphans = newest.join(stocks.select("symbol"), "symbol", "left_anti")
    return rule_row(orphans, "orphan_prices", F.count(F.lit(1)))


def extreme_daily_move(metrics: DataFrame, pct: float = 40.0) -> DataFrame:
    """WARN: metric rows in all history whose absolute daily return exceeds ``pct``."""
    limit = F.lit(pct).cast("decimal(10,4)")
    return rule_row(metrics, "extreme_daily_move", count_true(F.abs(F.col("daily_return")) > limit))


def data_freshness(staged: DataFrame, as_of: dt.date, max_days: int = 5) -> DataFrame:
    """WARN: 1 when the newest staged date is before ``as_of - max_days``; an empty table passes."""
    stale = F.when(F.max("trade_date") < F.date_sub(F.lit(as_of), max_days), 1).otherwise(0)
    return rule_row(staged, "data_freshness", stale)


def newest_counts(as_of: dt.date | Column) -> list[Column]:
    """Failure counts of the rules on newest bars; ``_known`` is NULL for a symbol that no stock has."""
    rules = price_predicates(as_of) | {"orphan_prices": F.col("_known").isNull()}
    return [count_true(pred).alias(name) for name, pred in rules.items()]


def rule_rows(counts: DataFrame, *keys: str) -> DataFrame:
    """Unpivot one column per rule into one row per rule, for each row of ``counts``."""
    stack = ", ".join(f"{i}, '{r.name}', '{r.target}', '{r.severity}', cast(`{r.name}` as bigint)" for i, r in enumerate(RULES, 1))
    return counts.selectExpr(
        *keys, f"stack({len(RULES)}, {stack}) as (rule_order, check_name, check_target, severity, failed_records)"
    )


def rules_per_run(counts: DataFrame) -> DataFrame:
    """The ten gate rules on the state that each of several runs left, ten rows a run.

    ``counts`` has one row per run with ``request_id``, ``batch_id``, the failures of each
    row rule and of ``extreme_daily_move``, and how many bars are staged
    (``staged_rows``) and recent (``fresh_rows``). Such a state has one row per bar.
    """
    empty = F.when(F.col("staged_rows") == 0, 1).otherwise(0)
    found = counts.withColumns({
        "warehouse_not_empty": empty, "metrics_not_empty": empty, "no_duplicate_prices": F.lit(0),
        "data_freshness": F.when((F.col("staged_rows") > 0) & (F.col("fresh_rows") == 0), 1).otherwise(0),
    })
    return rule_rows(found, "request_id", "batch_id").withColumn("passed", F.col("failed_records") == 0)


def evaluate_rules(raw: DataFrame, stocks: DataFrame, staged: DataFrame, metrics: DataFrame,
                   as_of: dt.date, extreme_pct: float = 40.0,
                   extra: list[tuple[Rule, DataFrame]] | None = None) -> DataFrame:
    """Run all ten gate rules, none skipped, one row each in gate order.

    The rules are fused into one aggregate per table they read: staged
    prices (emptiness, freshness), metrics (emptiness, extreme moves) and
    landed bars. One grouping of the landed bars gives each key's newest row
    and its number of rows, for the row rules, orphans and duplicates. The
    three one-row results are then unpivoted into the ten rule rows.

    ``extra`` adds rules of your own after the ten: each is a ``Rule`` and a
    one-row DataFrame with a ``failed_records`` column.
    """
    on_staged = staged.agg(
        empty_flag().alias("warehouse_not_empty"),
        F.when(F.max("trade_date") < F.date_sub(F.lit(as_of), 5), 1).otherwise(0).alias("data_freshness"),
    )
    limit = F.lit(extreme_pct).cast("decimal(10,4)")
    on_metrics = metrics.agg(
        empty_flag().alias("metrics_not_empty"),
        count_true(F.abs(F.col("daily_return")) > limit).alias("extreme_daily_move"),
    )
    known = stocks.select("symbol").distinct().withColumn("_known", F.lit(True))
    bars = raw.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.struct("ingested_at", "id", "open", "high", "low", "close")).alias("_newest")
    ).select("symbol", "trade_date", "_rows", "_newest.*")
    on_newest = bars.join(known, "symbol", "left").agg(
        *newest_counts(as_of), count_true(F.col("_rows") > 1).alias("no_duplicate_prices"),
    )
    rows = rule_rows(on_staged.crossJoin(on_metrics).crossJoin(on_newest))
    for i, (rule, failed) in enumerate(extra or [], len(RULES) + 1):
        rows = rows.unionByName(failed.select(
            F.lit(i).alias("rule_order"), F.lit(rule.name).alias("check_name"), F.lit(rule.target).alias("check_target"),
            F.lit(rule.severity).alias("severity"), F.col("failed_records").cast("bigint").alias("failed_records"),
        ))
    return rows.select(
        F.col("rule_order").cast("int").alias("rule_order"), "check_name", "check_target",
        "failed_records", "severity", (F.col("failed_records") == 0).alias("passed"),
    )


def failed_error_rules(results: DataFrame) -> list[str]:
    """Names of ERROR rules that did not pass (a handful of rows, collected)."""
    rows = results.where((F.col("severity") == ERROR) & ~F.col("passed")).select("check_name").collect()
    return sorted(r.check_name for r in rows)


# ---------------------------------------------------------------- schema tests

def check_not_null(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """NULL count per (target, column); each table is read once."""
    out = None
    for target, (df, cols) in tables.items():
        counts = df.agg(*[count_true(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        part = counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_count)").select(
            F.lit(target).alias("target"), "column_name", F.col("null_count").cast("bigint")
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_unique(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Distinct non-NULL values occurring in two or more rows, per (target, column)."""
    out = None
    for target, df, c in columns:
        dup = duplicated_keys(df.where(F.col(c).isNotNull()), [c])
        part = dup.select(F.lit(target).alias("target"), F.lit(c).alias("column_name"), F.col("n").alias("duplicated_values"))
        out = part if out is None else out.unionByName(part)
    return out


def check_unique_combination(grains: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Key combinations with two or more rows, per table grain."""
    out = None
    for target, df, keys in grains:
        part = duplicated_keys(df, keys).select(F.lit(target).alias("target"), F.col("n").alias("duplicated_keys"))
        out = part if out is None else out.unionByName(part)
    return out


def check_relationships(links: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Child rows whose non-NULL key matches no parent value, per relationship."""
    out = None
    for name, child, child_key, parent, parent_key in links:
        keys = parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull()).distinct()
        orphans = child.where(F.col(child_key).isNotNull()).join(keys, child_key, "left_anti")
        part = orphans.agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows")).select(
            F.lit(name).alias("name"), "orphan_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------- declared constraints

def price_constraint_counts(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Violations of the daily_prices table rules, one row per rule."""
    o, h, l, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))
    required = ("stock_id", "trade_date", "open", "high", "low", "close", "volume")
    any_null = F.lit(False)
    for name in required:
        any_null = any_null | F.col(name).isNull()
    row_rules = prices.agg(
        count_true(any_null).alias("not_null"),
        count_true(h < l).alias("high_low"),
        count_true((o <= 0) | (c <= 0)).alias("positive"),
        count_true(v < 0).alias("volume_nonnegative"),
    )
    surplus = prices.groupBy("stock_id", "trade_date").agg((F.count(F.lit(1)) - 1).alias("extra")).agg(
        F.coalesce(F.sum("extra"), F.lit(0)).cast("bigint").alias("unique_key")
    )
    orphans = prices.join(stocks.select("stock_id"), "stock_id", "left_anti").agg(
        F.count(F.lit(1)).cast("bigint").alias("foreign_key")
    )
    counts = row_rules.crossJoin(surplus).crossJoin(orphans)
    names = ("not_null", "high_low", "positive", "volume_nonnegative", "unique_key", "foreign_key")
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (rule, violations)").select(
        F.lit("daily_prices").alias("table_name"), "rule", F.col("violations").cast("bigint")
    )


# Longest text each stocks column may hold, as declared for the table.
STOCK_TEXT_LIMITS = (("symbol", 20), ("company_name", 150), ("sector", 100), ("exchange", 50))


def stock_constraint_counts(stocks: DataFrame) -> DataFrame:
    """Violations of the stocks table rules, one row per rule."""
    rules = {
        f"{'company' if c == 'company_name' else c}_length": count_true(F.length(F.col(c)) > n)
        for c, n in STOCK_TEXT_LIMITS
    }
    rules["unique_symbol"] = (F.count(F.lit(1)) - F.count_distinct("symbol")).cast("bigint")
    counts = stocks.agg(*[expr.alias(name) for name, expr in rules.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)").select(
        F.lit("stocks").alias("table_name"), "rule", F.col("violations").cast("bigint")
    )


def constraint_violations(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """All declared-rule violations; ``blocked`` is true on every row when any is non-zero."""
    counts = price_constraint_counts(prices, stocks).unionByName(stock_constraint_counts(stocks))
    blocked = counts.agg((F.max("violations") > 0).alias("blocked"))
    return counts.crossJoin(blocked)


def require_no_negative_volume(prices: DataFrame) -> None:
    """Refuse a publish when any row breaks the volume constraint."""
    n = prices.where(F.col("volume") < 0).count()
    if n:
        raise ConstraintViolation(f"volume_nonnegative: {n} row(s) with volume < 0; nothing was written")
