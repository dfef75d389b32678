"""Reply trees formatted as training conversations.

Messages answer other messages, so a discussion is a tree and each path from
its root to a leaf is one possible conversation. Paths are found with
self-joins that double the distance each time: a tree of depth d takes about
log2(d) joins up to its roots, and as many down the chosen branches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.session import materialize

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"
PART_CHARS = 1_000_000
LEARNED_ROLE = "assistant"
BRANCHES = 1

FORMATTED = pa.schema([
    ("tree_id", pa.int64()), ("branch", pa.int32()), ("part", pa.int32()), ("n_turns", pa.int64()), ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])
FORMATTED_DDL = ("tree_id long, branch int, part int, n_turns long, text string, "
                 "loss array<struct<start: long, end: long>>")

_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    """``text`` without any marker of the template; ``unescape`` gives it back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def parse(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    at = 0
    while at < len(text):
        role_end = text.index(TEXT, at)
        end = text.index(END, role_end)
        yield unescape(text[at + len(START):role_end]), unescape(text[role_end + len(TEXT):end])
        at = end + len(END)


def messages_of_turns(turns: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees with a single branch.

    Every row is a message that answers the row before it. Rows are ordered
    by turn (null first), then role and text, so repeated turns keep a fixed order. They
    are numbered by their place in one global order, which also splits a
    very long conversation over many tasks.
    """
    order = ["tree_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long").alias("tree_id"), F.col("turn").cast("long"), "role", "text")
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(spread.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    starts, at = [], 0
    for number, count in sorted(placed.groupBy(part.alias("part")).count().collect()):  # one row per partition
        starts.append((number, at))
        at += count
    starts = turns.sparkSession.createDataFrame(starts, "part long, start long")
    numbered = placed.join(F.broadcast(starts), part == F.col("part"))
    message_id = F.col("start") + F.col("place").bitwiseAND(2**33 - 1)
    return numbered.select(
        "tree_id", message_id.alias("message_id"), (message_id - 1).alias("parent_id"), "role", "text",
        F.lit(0.0).alias("score"),
    )


def reply_paths(messages: DataFrame, branches: int = BRANCHES) -> DataFrame:
    """The messages on the ``branches`` best root-to-leaf paths of each tree.

    ``messages`` has ``tree_id``, ``message_id`` (unique within its tree),
    ``parent_id`` and ``score``. A branch ranks by the mean score of its
    messages, ties by the smaller leaf. A message whose parent is not in its
    tree is a root; messages caught in a cycle have no root and lie on no
    path. A null score counts as zero, and a message given twice counts once.
    Returns ``tree_id``, ``message_id``, ``branch`` from 1 and ``depth`` from 1.
    """
    nodes = messages.groupBy("tree_id", "message_id").agg(
        F.min("parent_id").alias("parent_id"), F.max(F.coalesce("score", F.lit(0.0))).alias("score"))
    parents = nodes.select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("up"))
    same = (F.col("parent_id") == F.col("up")) & F.col("tree_id").eqNullSafe(F.col("_tree"))
    links = materialize(nodes.join(parents, same, "left").select(
        "tree_id", "message_id", "up", F.lit(1).cast("long").alias("depth"), F.col("score").cast("double").alias("total")))
    n, reach, jumps = links.count(), 1, []
    leaves = links.select("tree_id", "message_id").join(
        links.where("up is not null").select(F.col("tree_id").alias("_tree"), F.col("up").alias("_parent")).distinct(),
        F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("message_id") == F.col("_parent")), "left_anti")

    # Upwards: after k joins a message points 2^k messages up, or has reached its root and rests.
    rooted, going = links.where("up is null"), links.where("up is not null")
    while reach <= n and not going.isEmpty():
        jumps.append(going.select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_from"), F.col("up").alias("_to")))
        above = rooted.unionByName(going).select(
            F.col("tree_id").alias("_tree"), F.col("message_id").alias("_at"), F.col("up").alias("_up"),
            F.col("depth").alias("_depth"), F.col("total").alias("_total"))
        same = F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("up") == F.col("_at"))
        moved = materialize(going.join(above, same).select(
            "tree_id", "message_id", F.col("_up").alias("up"),
            (F.col("depth") + F.col("_depth")).alias("depth"), (F.col("total") + F.col("_total")).alias("total")))
        rooted, going = rooted.unionByName(moved.where("up is null")), moved.where("up is not null")
        reach *= 2

    best = Window.partitionBy("tree_id").orderBy((F.col("total") / F.col("depth")).desc(), "message_id")
    marked = (
        rooted.join(leaves.select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_leaf")),
                    F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("message_id") == F.col("_leaf")), "left_semi")
        .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
        .select("tree_id", "message_id", "branch", "depth")
    )
    # Downwards: jumps of falling length reach every message of a path exactly once.
    reach = 1 << max(len(jumps) - 1, 0)
    for jump in reversed(jumps):
        marked = materialize(marked)
        same = F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("message_id") == F.col("_from"))
        marked = marked.unionByName(marked.join(jump, same).select(
            "tree_id", F.col("_to").alias("message_id"), "branch", (F.col("depth") - reach).alias("depth")))
        reach //= 2
    return marked


def format_paths(messages: DataFrame, branches: int = BRANCHES) -> DataFrame:
    """Each chosen path of each tree as one conversation in the template, with its loss mask.

    ``loss`` holds the spans of ``text``, in code points, that a model should
    learn: the texts of assistant messages. Markers inside texts and roles are
    escaped reversibly. A conversation is one row; one of over
    ``PART_CHARS`` characters continues in further ``part`` rows, cut between
    turns, so no task holds a whole long conversation. Null roles and texts
    count as empty; an empty table gives no rows.
    """
    paths = reply_paths(messages, branches).select(
        F.col("tree_id").alias("_tree"), F.col("message_id").alias("_message"), "branch", "depth")
    same = F.col("tree_id").eqNullSafe(F.col("_tree")) & (F.col("message_id") == F.col("_message"))
    said = messages.select("tree_id", "message_id", F.struct("role", "text").alias("said"))
    turns = (
        said.groupBy("tree_id", "message_id").agg(F.min("said").alias("said")).join(paths, same)
        .select(F.col("tree_id").cast("long"), F.col("branch").cast("int"), "depth", "said.role", "said.text")
        .repartition("tree_id", "branch").sortWithinPartitions("tree_id", "branch", "depth")
    )
    return turns.drop("depth").mapInArrow(_format, FORMATTED_DDL)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, current, part = [], None, 0
    pieces, loss, size, turns = [], [], 0, 0
    for batch in batches:
        for tree_id, branch, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if current != (tree_id, branch) or size >= PART_CHARS:
                if turns:
                    rows.append((*current, part, turns, "".join(pieces), loss))
                part = part + 1 if current == (tree_id, branch) else 0
                current, pieces, loss, size, turns = (tree_id, branch), [], [], 0, 0
            head, body = f"{START}{escape(role or '')}{TEXT}", escape(text or "")
            if role == LEARNED_ROLE:
                loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
            pieces += [head, body, END]
            size += len(head) + len(body) + len(END)
            turns += 1
        if rows:
            yield _batch(rows, FORMATTED)
            rows = []
    if turns:
        yield _batch([(*current, part, turns, "".join(pieces), loss)], FORMATTED)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("branch", pa.int32()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])
DIGESTS_DDL = ("conv_id long, branch int, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back, as one row of digests each.

    ``formatted`` comes straight from ``format_paths``, whose tasks give the
    parts of a conversation one after another.
    """
    return formatted.mapInArrow(_digest, DIGESTS_DDL)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def finish() -> tuple:
        return (*current, turns, said.hexdigest(), learned_chars, learned.hexdigest(), chars)

    rows, current = [], None
    for batch in batches:
        for tree_id, branch, _, _, text, loss in zip(*(column.to_pylist() for column in batch.columns)):
            if current != (tree_id, branch):
                if current:
                    rows.append(finish())
                current, turns, chars, learned_chars = (tree_id, branch), 0, 0, 0
                said, learned = hashlib.sha256(), hashlib.sha256()
            for role, body in parse(text):
                said.update(f"{role}\n{body}\n".encode())
                turns += 1
            for span in loss:
                body = unescape(text[span["start"]:span["end"]])
                learned.update(body.encode())
                learned_chars += len(body)
            chars += len(text)
        if rows:
            yield _batch(rows, DIGESTS)
            rows = []
    if current:
        yield _batch([finish()], DIGESTS)
