"""Chat transcripts from reply trees, with DataFrame functions only.

Messages point at the message they reply to. Self-joins that double their reach
each time give every message its way to the root and the summed score of it;
the best leaves of a tree are chosen, and the joins are followed back to list
the messages on each chosen path. A path becomes one conversation, a list of
segments whose texts, put together, are the training text. Segments under the
loss mask are the assistant's own words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import new_work_dir
from gridcast.sources.store import stage

START, END = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat templates open like this; a backslash after the first character disarms them.
_ARMED = r"([<\[])(\\*)(?=\||/?s>|/?INST\])"
_DISARMED = r"([<\[])(\\*)\\(?=\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """Text in which no control string of a template occurs; one more backslash where there already was one."""
    return F.regexp_replace(text, _ARMED, r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _DISARMED, "$1$2")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every tree: ``tree, branch, depth, node``.

    ``messages`` has ``tree, node, parent, score``. Branches rank by their
    summed score (null counts as 0), ties by the smaller leaf. A parent that is
    not in the tree counts as none; messages that reply in a circle, or have no
    tree or node id, are on no path.
    """
    folder = new_work_dir(messages.sparkSession, "reply-trees")
    own = messages.where("tree is not null and node is not null").groupBy("tree", "node").agg(F.min("parent").alias("parent"), F.max("score").alias("score"))
    parents = own.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    first = own.join(parents, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.coalesce("score", F.lit(0)).cast("double").alias("total"), F.lit(1).cast("long").alias("steps")
    )
    reach = [stage(first, f"{folder}/0")]
    size = reach[0].count()
    arrived = [reach[0].where("up is null")]  # messages that have found their root
    while 2 ** (len(reach) - 1) <= size and not reach[-1].where("up is not null").isEmpty():
        known = reduce(DataFrame.unionByName, [*arrived, reach[-1].where("up is not null")])
        far = known.select("tree", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("total").alias("total2"), F.col("steps").alias("steps2"))
        doubled = reach[-1].where("up is not null").join(far, ["tree", "up"]).select(
            "tree", "node", F.col("up2").alias("up"), (F.col("total") + F.col("total2")).alias("total"), (F.col("steps") + F.col("steps2")).alias("steps")
        )
        reach.append(stage(doubled, f"{folder}/{len(reach)}"))
        arrived.append(reach[-1].where("up is null"))
    replied = reach[0].select("tree", F.col("up").alias("node")).where("node is not null").distinct()
    leaves = reduce(DataFrame.unionByName, arrived).join(replied, ["tree", "node"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "node"))
    path = leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("tree", "branch", F.col("steps").alias("depth"), "node")
    path = stage(path, f"{folder}/leaves")
    for power in range(len(reach) - 2, -1, -1):
        jump = reach[power].where("up is not null").select("tree", "node", "up")
        above = path.join(jump, ["tree", "node"]).select("tree", "branch", (F.col("depth") - 2**power).alias("depth"), F.col("up").alias("node"))
        path = path.unionByName(stage(above, f"{folder}/above{power}"))
    return path


def transcripts(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation per chosen path: ``tree, branch, segments``.

    ``messages`` has ``tree, node, parent, role, text, score``. Each turn gives
    three segments ``struct<text, loss>``: its head with the role, its escaped
    text (under the loss mask if the role is ``assistant``), its end. Null
    roles and texts are empty.
    """
    path = best_paths(messages, branches)
    said = messages.groupBy("tree", "node").agg(F.min(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))).alias("said"))
    turns = path.join(said, ["tree", "node"]).select("tree", "branch", F.struct("depth", "said.role", "said.text").alias("turn"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def formatted(turn: Column) -> Column:
        head = F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))
        never = F.lit(False)
        return F.array(segment(head, never), segment(escaped(turn["text"]), turn["role"] == "assistant"), segment(F.lit(END), never))

    listed = turns.groupBy("tree", "branch").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return listed.select("tree", "branch", F.flatten(F.transform("turns", formatted)).alias("segments"))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def turns_of(text: Column) -> Column:
    """Read a training text back as ``array<struct<role, text>>``."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda part: part.startswith(START))

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.url_decode(F.substr(head, F.lit(len(START) + 1)))
        return F.struct(role.alias("role"), unescaped(F.substr(part, F.length(head) + 2)).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given as rows ``conv_id, turn, role, text`` and summarise what the result reads back as.

    Each row replies to the one before it by turn; rows with equal turns follow
    each other by role and text. Rows without a ``conv_id`` are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text")
    messages = messages.where("tree is not null").withColumn("parent", F.nullif(F.col("node") - 1, F.lit(0))).withColumn("score", F.lit(0.0))
    messages = stage(messages, f"{new_work_dir(conversations.sparkSession, 'conversations')}/messages")
    made = transcripts(messages).withColumn("formatted", training_text(F.col("segments"))).withColumn("read", turns_of(F.col("formatted")))
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return made.select(
        F.col("tree").alias("conv_id"),
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
