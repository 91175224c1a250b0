"""Chat formatting of reply trees.

Messages form trees: each message but the root answers another one. Every path from
the root to a leaf is a branch, a conversation that happened. Branches are ranked by
score and the best ones of a tree are written in a chat template, each as one text in
segments, with the assistant's texts marked for the loss.

Paths are found by repeated self-joins that double the covered length each time, so a
thread of a thousand messages takes ten rounds; only ids travel through them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import saved

START, END = "<|im_start|>", "<|im_end|>"
# Inside texts every "<|" gets one more bar, so a mark with one bar is never text.
# A line break inside a role becomes this mark.
ROLE_BREAK = "<|nl|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)", r"<$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def turns_as_tree(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each turn answers the
    one before it. Rows that share a turn follow each other by role and text."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select(F.col("conv_id").alias("tree"), place.cast("long").alias("message"), "role", "text").withColumn(
        "parent", F.when(F.col("message") > 1, F.col("message") - 1)).withColumn("score", F.lit(0.0))


def branches(messages: DataFrame) -> DataFrame:
    """(tree, leaf, message, back) for every message on the path from each leaf to its
    root; ``back`` is its distance from the leaf.

    A message whose parent is missing or null is a root. Branches that lead up into a cycle
    never begin and are left out, and so are messages without a tree or an id.
    """
    ids = messages.select("tree", "message")
    links = messages.select("tree", "message", "parent").join(
        ids.select("tree", F.col("message").alias("parent")), ["tree", "parent"]).filter("parent <> message")
    sizes = ids.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    up = saved(links.select("tree", "message", F.col("parent").alias("above")).join(sizes, "tree"), "chat-links")
    leaves = ids.join(up.select("tree", F.col("above").alias("message")), ["tree", "message"], "left_anti")
    paths = saved(leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("back")), "chat-paths")
    length, endless = 1, ids.limit(0)
    while not up.isEmpty():
        # ``up`` leads ``length`` messages up, ``paths`` covers the first ``length`` of each path.
        further = paths.join(up, ["tree", "message"]).select(
            "tree", "leaf", F.col("above").alias("message"), (F.col("back") + length).alias("back"))
        paths = saved(paths.union(further), "chat-paths")
        next_up = up.select("tree", F.col("message").alias("above"), F.col("above").alias("top"))
        up = saved(up.join(next_up, ["tree", "above"]).select("tree", "message", F.col("top").alias("above"), "size"), "chat-links")
        length *= 2
        # No path of a tree is longer than the tree, unless it runs in a cycle.
        endless = endless.union(up.filter(F.col("size") <= length).select("tree", "message"))
        up = up.filter(F.col("size") > length)
    return paths.join(endless.select("tree", F.col("message").alias("leaf")), ["tree", "leaf"], "left_anti")


def formatted_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` best branches of each tree in the chat template.

    ``messages`` has tree, message (unique in its tree), parent, role, text and score;
    other columns are ignored. A branch scores the mean of its messages, null counting
    as 0; ties go to the longer branch, then the smaller leaf. Null texts and roles are
    empty. Returns tree, leaf, rank and segments, an array of (text, loss) whose texts
    together are the formatted conversation.
    """
    paths = branches(messages)
    full = paths.join(messages.select("tree", "message", "role", "text", "score"), ["tree", "message"])
    ranked = full.groupBy("tree", "leaf").agg(
        F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"), F.count(F.lit(1)).alias("length"))
    order = Window.partitionBy("tree").orderBy(F.desc("mean"), F.desc("length"), "leaf")
    chosen = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_tree)
    role = F.coalesce("role", F.lit(""))
    said = F.struct(
        (-F.col("back")).alias("place"),
        F.concat(F.lit(START), F.regexp_replace(escaped(role), "\n", ROLE_BREAK), F.lit("\n")).alias("head"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"), (role == "assistant").alias("loss"))
    lines = full.join(chosen.select("tree", "leaf", "rank"), ["tree", "leaf"]).groupBy("tree", "leaf", "rank").agg(
        F.sort_array(F.collect_list(said)).alias("said"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return lines.select("tree", "leaf", "rank", F.flatten(F.transform("said", lambda m: F.array(
        segment(m["head"], F.lit(False)), segment(m["text"], m["loss"]), segment(F.lit(END + "\n"), F.lit(False))))
    ).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str = "segments") -> Column:
    """The text under the loss mask as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parsed_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were said."""
    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(head) + 2, F.length(part) - F.length(head) - 1 - len(END + "\n"))
        return F.struct(unescaped(F.replace(head, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescaped(body).alias("text"))
    parts = F.split(text, START.replace("|", r"\|"))
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations of ``turns`` and describe each as read back from the
    formatted text: turns, digests of all turns and of the text under the loss mask."""
    done = formatted_branches(turns_as_tree(turns)).select(
        F.col("tree").alias("conv_id"), formatted_text().alias("formatted"), loss_text().alias("learned"))
    read = done.withColumn("turns", parsed_turns(F.col("formatted")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
