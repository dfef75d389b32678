"""The trie of conversation prefixes, aggregated with ROLLUP.

Conversations that start with the same turns share a path from the root. A
conversation is one row of turn columns, so ``ROLLUP`` over the columns
counts every prefix of every conversation in one aggregation, and
``grouping_id`` tells how long each prefix is. A longer conversation continues in
further rows of the same columns, each keyed by the node that the row before it
ends in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.ordering import HOT_ROWS, find_hot_keys, with_position
from pricewell.session import materialize

BLOCK = 8                # turn columns in a row
IDS_PER_CHUNK = 50_000   # conversation ids joined in one text before they are hashed
TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
NODE = ["depth", "key_a", "key_b"]


def turn_identity() -> Column:
    """What makes two turns equal, their role and text as a 128-bit digest, and the text's size in bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.struct(F.unhex(digest).alias("id"), F.octet_length(text).cast("long").alias("bytes"))


def placed(digest: Column, place: Column) -> tuple[Column, Column]:
    """Two independent hashes of a turn at its place; those of a path, combined by XOR, name its last node."""
    return F.xxhash64(place, digest), F.xxhash64(digest, place, F.lit("second"))


def turn_rows(turns: DataFrame, conversations: DataFrame | None = None, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Rows of ``BLOCK`` turns: ``conv_id``, ``block`` from 0, the turn columns and the keys before and after the row.

    ``conversations`` names those that may lack turns; each gets an empty first row.
    """
    known = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), "turn", turn_identity().alias("t"))
    numbered = with_position(known, ["conv_id"], ["turn", "t"], "place", find_hot_keys(known, ["conv_id"], hot_rows))
    slot = (F.col("place") - 1) % BLOCK + 1
    a, b = placed(F.col("t.id"), F.col("place"))
    rows = numbered.groupBy("conv_id", F.expr(f"(place - 1) div {BLOCK}").alias("block")).agg(
        *[F.max(F.when(slot == i, F.col("t"))).alias(name) for i, name in enumerate(TURNS, 1)],
        F.max("place").alias("depth"), F.bit_xor(a).alias("a"), F.bit_xor(b).alias("b"))
    if conversations is not None:
        given = conversations.select(F.col("conv_id").cast("long")).where(F.col("conv_id").isNotNull()).distinct()
        empty = given.join(known, "conv_id", "left_anti").withColumns(
            {"block": F.lit(0).cast("long"), "depth": F.lit(0).cast("long"), "a": F.lit(0).cast("long"), "b": F.lit(0).cast("long")})
        rows = rows.unionByName(empty, allowMissingColumns=True)
    upto = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = rows.withColumns({"key_a": F.bit_xor("a").over(upto), "key_b": F.bit_xor("b").over(upto)})
    last = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("block").desc())) == 1
    return after.select(
        "conv_id", "block", *TURNS, "depth", "key_a", "key_b", last.alias("ends_here"),
        F.col("key_a").bitwiseXOR(F.col("a")).alias("from_a"), F.col("key_b").bitwiseXOR(F.col("b")).alias("from_b"))


def rolled_up(rows: DataFrame, **measures: str) -> DataFrame:
    """``measures`` over the members of every node, with the node's and its parent's keys and its last text's size."""
    columns = ", ".join(TURNS)
    sums = ", ".join(f"{expression} AS {name}" for name, expression in measures.items())
    groups = rows.sparkSession.sql(f"""
        SELECT block, from_a, from_b, {columns}, {BLOCK} - bit_count(grouping_id()) AS level, {sums}
        FROM {{rows}} GROUP BY block, from_a, from_b, ROLLUP({columns})""", rows=rows)
    # A prefix longer than its conversations isn't a node, and a later row's empty prefix is the node before it.
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    nodes = groups.withColumn("last", last).where(
        F.when(F.col("level") == 0, F.col("block") == 0).otherwise(F.col("last").isNotNull()))
    parent, keys = [F.col("from_a"), F.col("from_b")], [F.col("from_a"), F.col("from_b")]
    for i, name in enumerate(TURNS, 1):
        at = placed(F.col(f"{name}.id"), F.col("block") * BLOCK + i)
        keys = [k.bitwiseXOR(F.when(F.col("level") >= i, h).otherwise(F.lit(0))) for k, h in zip(keys, at)]
        parent = [k.bitwiseXOR(F.when(F.col("level") > i, h).otherwise(F.lit(0))) for k, h in zip(parent, at)]
    return nodes.select(
        (F.col("block") * BLOCK + F.col("level")).alias("depth"), keys[0].alias("key_a"), keys[1].alias("key_b"),
        parent[0].alias("parent_a"), parent[1].alias("parent_b"), F.coalesce("last.bytes", F.lit(0)).alias("bytes"), *measures)


def hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's id list, whose parts arrive in order; only one part is held at a time."""
    node, state = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*[pa.array([v], pa.int64()) for v in node], pa.array([state.hexdigest()])], [*NODE, "ends_sha256"])

    for batch in batches:
        out = []
        for *key, ids in zip(*(batch.column(name).to_pylist() for name in [*NODE, "ids"])):
            if key != node:
                if node is not None:
                    out.append(done())
                node, state = key, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        if out:
            yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]
    if node is not None:
        yield done()


def ends_of_nodes(rows: DataFrame) -> DataFrame:
    """Per node where conversations end, the hash of their ids in ascending order, joined by commas.

    The ids are joined in ranges that many tasks share, so a node that very many
    conversations end in costs its last task one row per range.
    """
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(IDS_PER_CHUNK))
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    parts = rows.where("ends_here").groupBy(*NODE, first.alias("first")).agg(F.array_join(ids, ",").alias("ids"))
    ordered = parts.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return ordered.select(*NODE, "ids").mapInArrow(hashed_lists, "depth long, key_a long, key_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is named by ``conv_id``, the smallest conversation that starts
    with it, and ``depth``, its number of turns; ``parent_conv_id`` names its
    parent, one turn shorter. ``n_convs`` conversations start with it,
    ``n_children`` nodes continue it and ``n_leaves`` nodes of its subtree, itself
    included, have no continuation. ``saved_tokens`` counts the bytes of text in its
    subtree that need not be processed again if every node is processed once.
    ``ends_sha256`` is the hash of the ids that end in it.

    Turns are ordered by ``turn``, nulls first; equal turn numbers follow in a
    fixed order, and repeated rows are turns of their own. Null roles and
    texts are empty. Rows without ``conv_id`` are left out. Other columns are
    ignored. ``conversations`` (``conv_id``) may add ones without turns, which
    are members of the root. Without any conversation there is no node.
    """
    rows = materialize(turn_rows(turns, conversations, hot_rows))
    nodes = materialize(rolled_up(rows, conv_id="min(conv_id)", n_convs="count(*)"))

    # Each node's saving is credited to the conversation that names it. That conversation
    # names a path of nodes down to its last turn, so a subtree's total is that of its members less
    # what its own name holds above it.
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")
    ).agg(F.count(F.lit(1)).alias("n_children"))
    path = Window.partitionBy("conv_id").orderBy("depth")
    saving = (F.col("n_convs") - 1) * F.col("bytes")
    named = materialize(
        nodes.join(children, NODE, "left").fillna(0, ["n_children"]).withColumn("saving", saving)
        .withColumn("above", F.coalesce(F.sum("saving").over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("top", F.lag("depth").over(path).isNull() & (F.col("depth") > 0)))
    credits = named.groupBy("conv_id").agg(
        F.sum("saving").alias("credit"), F.count_if(F.col("n_children") == 0).alias("leaf"))
    totals = rolled_up(rows.join(credits, "conv_id"), credit="sum(credit)", n_leaves="sum(leaf)").select(*NODE, "credit", "n_leaves")

    # Only the first node that a conversation names can have a parent of another name.
    tops = named.where("top").select((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"),
                                     F.col("parent_b").alias("key_b"), F.col("conv_id").alias("child"))
    parents = tops.join(nodes.select(*NODE, "conv_id"), NODE).select(
        F.col("child").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return (
        named.join(totals, NODE).join(ends_of_nodes(rows), NODE, "left").join(parents, ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
            "n_convs", "n_children", "n_leaves", (F.col("credit") - F.col("above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
    )
