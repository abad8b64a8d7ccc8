"""Formatting message threads as training conversations.

Messages form reply trees. Iterative self-joins walk from every message to the
root, doubling the distance each time, and add up the scores on the way; the
branches (root-to-leaf paths) are ranked by their total, and each chosen one
is written as one conversation. The template marks the turns with control
strings. Control strings inside texts are escaped, so that a conversation can
always be read back, and the loss mask says where the assistant speaks.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewbridge.session import checkpoint_root

ASSISTANT = "assistant"
#: A control string, or an escaped one: each escape puts one more backslash behind the bracket.
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|/?ROLE\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|/?ROLE\])")
TURN = re.compile(r"\[INST\] (?:\[ROLE\](.*?)\[/ROLE\] )?(.*?) \[/INST\]|<s>(.*?)</s>", re.DOTALL)
FORMATTED = "struct<text: string, loss: array<struct<start: int, end: int>>>"
TURNS = "array<struct<role: string, text: string>>"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """One conversation from (role, text) pairs, and the spans of the assistant's texts (the loss mask).

    Null texts and roles are written as empty ones.
    """
    formatted, length, loss = [], 0, []
    for role, text in turns:
        role, text = role or "", escape(text or "")
        if role == ASSISTANT:
            loss.append((length + 3, length + 3 + len(text)))
            turn = f"<s>{text}</s>"
        elif role == "user":
            turn = f"[INST] {text} [/INST]"
        else:
            turn = f"[INST] [ROLE]{escape(role)}[/ROLE] {text} [/INST]"
        formatted.append(turn)
        length += len(turn)
    return "".join(formatted), loss


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a conversation was formatted from."""
    turns = []
    for turn in TURN.finditer(formatted):
        role, text, reply = turn.groups()
        turns.append((ASSISTANT, unescape(reply)) if reply is not None else
                     ("user" if role is None else unescape(role), unescape(text)))
    return turns


def replies_in_order(turns: DataFrame) -> DataFrame:
    """Reply chains from a table of numbered turns (conv_id, turn, role, text).

    Every row answers the one before it in its conversation. Rows that share
    a turn number follow each other by role and text; repeated rows all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    chain = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("place"))
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    return chain.select("conv_id", F.concat_ws(":", name, "place").alias("message_id"),
                        F.when(F.col("place") > 1, F.concat_ws(":", name, F.col("place") - 1)).alias("parent_id"),
                        "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, per_thread: int = 1) -> DataFrame:
    """The messages on the ``per_thread`` highest-scored branches of each reply tree.

    ``messages`` has message_id (unique), parent_id (null for the first
    message of a tree) and score (null counts as 0). Returns each message as
    one column ``message`` with all its columns, with leaf_id (which names the branch), rank (from 1; ties go to the
    smaller leaf_id) and depth (from 0). A message whose parent is missing
    starts a tree of its own; messages in a circle of replies have no first
    message and are left out.
    """
    checkpoint_root(messages.sparkSession)
    messages = messages.select("message_id", "parent_id", "score",
                               F.struct(*[F.col(f"`{c}`") for c in messages.columns]).alias("message")).checkpoint()
    ids = messages.select(F.col("message_id").alias("parent_id"), F.lit(True).alias("found"))
    # up: the ancestor reached so far; total, depth and root: what lies below it, this message included
    known = (messages.join(ids, "parent_id", "left")
             .select("message_id", F.when(F.col("found"), F.col("parent_id")).alias("up"),
                     F.coalesce("score", F.lit(0.0)).alias("total"), F.when(F.col("found"), 1).otherwise(0).alias("depth"),
                     F.col("message_id").alias("root"))).checkpoint()
    rooted, climbing = known.filter("up IS NULL"), known.filter("up IS NOT NULL")
    steps, before, now = [], None, climbing.count()
    while now and now != before:  # only circles are left once a round takes no message to its root
        steps.append(climbing.select("message_id", "up"))
        above = rooted.unionByName(climbing).select(
            F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"),
            F.col("depth").alias("farther"), F.col("root").alias("top"))
        known = (climbing.join(above, "up")
                 .select("message_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
                         (F.col("depth") + F.col("farther")).alias("depth"), F.col("top").alias("root")).checkpoint())
        rooted, climbing = rooted.unionByName(known.filter("up IS NULL")), known.filter("up IS NOT NULL")
        before, now = now, climbing.count()
    parents = messages.select(F.col("parent_id").alias("message_id")).filter("message_id IS NOT NULL").distinct()
    order = Window.partitionBy("root").orderBy(F.desc("total"), "message_id")
    path = (rooted.join(parents, "message_id", "left_anti").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= per_thread)
            .select("message_id", F.col("message_id").alias("leaf_id"), "rank"))
    for step in steps:  # 1, 2, 4, ... messages up: together they reach every message on the branch
        up = path.join(step, "message_id").select(F.col("up").alias("message_id"), "leaf_id", "rank")
        path = path.unionByName(up).checkpoint()
    return (messages.select("message_id", "message").join(path, "message_id")
            .join(rooted.select("message_id", "depth"), "message_id").drop("message_id"))


def conversation(turns: Column | str) -> Column:
    """Format an array of (role, text) structs: the text, and the spans under the loss mask in code points."""
    @F.arrow_udf(FORMATTED)
    def write(rows: pa.Array) -> pa.Array:
        found = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in rows.to_pylist()]
        return pa.array([{"text": text, "loss": [{"start": a, "end": b} for a, b in loss]} for text, loss in found],
                        pa.struct([("text", pa.string()),
                                   ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return write(turns)


def read_conversation(formatted: Column | str) -> Column:
    """The array of (role, text) structs that a formatted text holds."""
    @F.arrow_udf(TURNS)
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([[{"role": role, "text": text} for role, text in parse_turns(t)] for t in texts.to_pylist()],
                        pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return read(formatted)


def masked_text(conversation: Column | str) -> Column:
    """All text under the loss mask, unescaped and joined."""
    @F.arrow_udf("string")
    def read(rows: pa.Array) -> pa.Array:
        return pa.array(["".join(unescape(row["text"][s["start"]:s["end"]]) for s in row["loss"])
                         for row in rows.to_pylist()], pa.string())

    return read(conversation)


def format_threads(messages: DataFrame, per_thread: int = 1) -> DataFrame:
    """One row per chosen branch: conv_id, leaf_id, rank, text and loss.

    ``messages`` are those of ``best_branches`` with conv_id, role and text.
    """
    turn = F.struct("depth", "message.role", "message.text")
    return (best_branches(messages, per_thread).groupBy("message.conv_id", "leaf_id", "rank")
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .withColumn("found", conversation(F.transform("turns", lambda t: F.struct(t["role"], t["text"]))))
            .select("conv_id", "leaf_id", "rank", "found.text", "found.loss"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation of a table of numbered turns, read it back, and summarize what came back."""
    back = (format_threads(replies_in_order(turns))
            .select("conv_id", "text", read_conversation("text").alias("turns"),
                    masked_text(F.struct("text", "loss")).alias("learned")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("text").cast("long").alias("formatted_chars"))
