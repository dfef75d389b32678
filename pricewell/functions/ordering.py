"""The previous row of each row within its group, safe for very large groups.

A window partitioned by the group key puts a whole group into one task. That
is fine for ordinary keys, but one key may hold a large share of all rows.
Such hot keys are detected with one grouped count and handled differently:
their rows are range-partitioned on (key, order), so one key spreads over
many tasks, each task takes the previous row inside itself, and the first
row of each piece gets its predecessor from a small table of piece
boundaries (one row per task and key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.session import materialize

HOT_ROWS = 1_000_000


def _sorted(order: list[str], descending: bool):
    return [F.col(c).desc() if descending else F.col(c).asc() for c in order]


def find_hot_keys(df: DataFrame, key: list[str], hot_rows: int = HOT_ROWS) -> DataFrame | None:
    """Keys with more than ``hot_rows`` rows, or None when there are none.

    One grouped count, combined map-side. There are at most
    rows / ``hot_rows`` such keys, so the result is small; it is computed
    once and kept in the checkpoint folder. Count on the cheapest source
    that bounds the rows per key (usually the landing table itself).
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = materialize(counts.where(F.col("_rows") > hot_rows).select(*key))
    return None if hot.limit(1).count() == 0 else hot


def _split(df: DataFrame, key: list[str], hot: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    if hot is None:
        return df, None
    return df.join(hot, key, "left_anti"), df.join(hot, key, "left_semi")


def _pieces(df: DataFrame, key: list[str], order: list[str], descending: bool) -> DataFrame:
    """Rows range-partitioned on (key, order) with their piece number, computed once."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(n, *[F.col(c) for c in key], *_sorted(order, descending))
    return materialize(spread.withColumn("_piece", F.spark_partition_id()))


def with_previous(df: DataFrame, key: list[str], order: list[str], values: list[str],
                  hot: DataFrame | None = None, prefix: str = "prev_", descending: bool = False) -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the previous row of the group.

    The order columns must make rows unique within a group; ``descending``
    walks the group backwards, which gives the next row instead. Keys in
    ``hot`` (see ``find_hot_keys``) are split across tasks by range
    partitioning; all others use a window.
    """
    cold, hot = _split(df, key, hot)
    w = Window.partitionBy(*key).orderBy(*_sorted(order, False))
    step = F.lead if descending else F.lag
    out = cold.select("*", *[step(v).over(w).alias(prefix + v) for v in values])
    if hot is None:
        return out
    return out.unionByName(_previous_in_pieces(hot, key, order, values, prefix, descending))


def _previous_in_pieces(df: DataFrame, key: list[str], order: list[str], values: list[str], prefix: str,
                        descending: bool) -> DataFrame:
    spread = _pieces(df, key, order, descending)
    inside = Window.partitionBy("_piece", *key).orderBy(*_sorted(order, descending))
    local = spread.select(
        "*",
        F.row_number().over(inside).alias("_n"),
        *[F.lag(v).over(inside).alias(prefix + v) for v in values],
    )
    last_of = F.min_by if descending else F.max_by
    ends = spread.groupBy("_piece", *key).agg(last_of(F.struct(*values), F.struct(*order)).alias("_last"))
    before = Window.partitionBy(*key).orderBy("_piece")
    carried = ends.select("_piece", *key, F.lag("_last").over(before).alias("_carry"))
    joined = local.join(carried, ["_piece", *key], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_n") == 1, F.col("_carry")[v]).otherwise(F.col(prefix + v)).alias(prefix + v)
            for v in values
        ],
    )


def with_max_before(df: DataFrame, key: list[str], order: list[str], value: str, out: str,
                    hot: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the earlier rows of the group (NULL on the first).

    Hot keys are split as in ``with_previous``: each piece takes its own
    running maximum, and the maxima of the earlier pieces are carried in.
    """
    cold, hot = _split(df, key, hot)
    earlier = Window.partitionBy(*key).orderBy(*_sorted(order, False)).rowsBetween(Window.unboundedPreceding, -1)
    result = cold.select("*", F.max(value).over(earlier).alias(out))
    if hot is None:
        return result
    spread = _pieces(hot, key, order, False)
    inside = Window.partitionBy("_piece", *key).orderBy(*_sorted(order, False)).rowsBetween(Window.unboundedPreceding, -1)
    local = spread.select("*", F.max(value).over(inside).alias("_local"))
    piece_max = spread.groupBy("_piece", *key).agg(F.max(value).alias("_piece_max"))
    carry = piece_max.select(
        "_piece", *key,
        F.max("_piece_max").over(Window.partitionBy(*key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    split = local.join(carry, ["_piece", *key], "left").select(*hot.columns, F.greatest("_local", "_carry").alias(out))
    return result.unionByName(split)


def with_position(df: DataFrame, key: list[str], order: list[str], out: str, hot: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the row's place in its group from 1, by ``order`` with nulls first.

    Hot keys are split as in ``with_previous``: each piece numbers its own
    rows, and the lengths of the earlier pieces are added.
    """
    cold, hot = _split(df, key, hot)
    result = cold.withColumn(out, F.row_number().over(Window.partitionBy(*key).orderBy(*_sorted(order, False))).cast("long"))
    if hot is None:
        return result
    spread = _pieces(hot, key, order, False)
    local = spread.withColumn("_n", F.row_number().over(Window.partitionBy("_piece", *key).orderBy(*_sorted(order, False))))
    before = Window.partitionBy(*key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carry = spread.groupBy("_piece", *key).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_piece", *key, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_carry"))
    split = local.join(carry, ["_piece", *key]).select(*hot.columns, (F.col("_n") + F.col("_carry")).alias(out))
    return result.unionByName(split)
