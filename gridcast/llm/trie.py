"""The prefix trie of conversations: which openings they share, and what storing each opening once would save.

The trie is built by halving depths, as in a van Emde Boas layout. Turns are
digested, and digests of neighbouring blocks joined, until blocks are half as
long as the longest conversation. Then conversations are cut at half depth; the
cut prefix gets a name, and everything above and below the cut is cut again in
the same way, all parts in one join. When blocks are single turns, every prefix
has its name. Totals take the way back: the totals of a lower forest are grafted
onto the nodes above the cut that lead to it, first within pairs of turns, then
pairs of pairs. The number of steps grows with the logarithm of the depth, and no
task needs a whole conversation or all conversations that share an opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import new_work_dir
from gridcast.sources.store import stage

#: Rows of a conversation are numbered within stretches of so many turn numbers.
STRETCH = 1024
#: Ids of conversations that end at a node are joined in stretches of so many ids.
IDS_AT_ONCE = 4096
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _digest(*parts: Column) -> Column:
    """The first 128 bits of a SHA-256."""
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def placed(conversations: DataFrame) -> DataFrame:
    """The turns of conversations in order: ``conv_id, place, said, words``.

    ``conversations`` has ``conv_id, turn, role, text``. Turns are ordered by
    ``turn`` (null first), then role and text, and numbered from 0. ``said`` is a
    digest of role and text (null: empty), ``words`` counts the text's words.
    Rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(2**62))).cast("long")
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), stretch.alias("stretch"), "turn", role.alias("role"), text.alias("text"))
    counts = turns.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("stretch")) - F.col("n")
    number = F.row_number().over(Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")) - 1
    said = _digest(F.octet_length("role").cast("string").cast("binary"), F.lit(b":"), F.col("role").cast("binary"), F.col("text").cast("binary"))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    inside = turns.select("conv_id", "stretch", number.alias("number"), said.alias("said"), words.alias("words"))
    return inside.join(counts.select("conv_id", "stretch", before.alias("before")), ["conv_id", "stretch"]).select("conv_id", (F.col("before") + F.col("number")).cast("long").alias("place"), "said", "words")


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _named_prefixes(turns: DataFrame, members: DataFrame, halvings: int, folder: str) -> DataFrame:
    """A name for every prefix of every conversation: ``conv_id, place, name``, with ``place`` its number of turns."""
    blocks = [turns.select("conv_id", F.col("place").alias("block"), "said")]
    for level in range(1, halvings):
        half = blocks[-1].groupBy("conv_id", F.floor(F.col("block") / 2).alias("block")).agg(
            *(F.max(F.when(F.col("block") % 2 == side, F.col("said"))).alias(f"half{side}") for side in (0, 1))
        )
        both = half.where("half0 is not null and half1 is not null").select("conv_id", "block", _digest(F.col("half0"), F.col("half1")).alias("said"))
        blocks.append(stage(both, f"{folder}/blocks{level}"))
    named = [members.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit(b"").alias("name"))]
    for level in range(halvings - 1, -1, -1):
        upper = blocks[level].select("conv_id", (F.col("block") * 2**level).alias("place"), "said")
        cut = _union(named).join(upper, ["conv_id", "place"]).select("conv_id", (F.col("place") + 2**level).alias("place"), _digest(F.col("name"), F.col("said")).alias("name"))
        named.append(stage(cut, f"{folder}/names{level}"))
    return _union(named)


def _ends(prefixes: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each prefix, ascending: ``name, ends_sha256``.

    Ids are joined in short stretches first; a prefix that very many conversations
    end at is then hashed stretch by stretch.
    """
    last = prefixes.groupBy("conv_id").agg(F.max_by("name", "place").alias("name"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    stretches = last.groupBy("name", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("stretch")).agg(joined.alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, running = None, None
        for batch in batches:
            names, digests = [], []
            for own, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if own == name:
                    running.update(b",")
                else:
                    if running:
                        names.append(name)
                        digests.append(running.hexdigest())
                    name, running = own, hashlib.sha256()
                running.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())], ["name", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([running.hexdigest()])], ["name", "ends_sha256"])

    return stretches.repartition("name").sortWithinPartitions("name", "stretch").mapInArrow(hashed, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for every distinct opening of the conversations, with what lies below it.

    ``turns`` is made by :func:`placed`, or has places from 0 on without gaps.
    ``members`` has the ``conv_id`` of conversations that may have no turns; by
    default there are none such. A node is named by ``conv_id``, its smallest
    member, and ``depth``, its number of turns. ``n_leaves`` and ``saved_tokens``
    are summed over the subtree, the node itself included; ``saved_tokens`` counts
    the words that need no second copy when shared turns are stored once. Without
    any conversation there are no nodes.
    """
    folder = new_work_dir(turns.sparkSession, "prefix-trie")
    turns = stage(turns.select("conv_id", "place", "said", "words"), f"{folder}/turns")
    members = turns.select("conv_id") if members is None else members.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).unionByName(turns.select("conv_id"))
    members = stage(members.distinct(), f"{folder}/members")
    halvings = ((turns.agg(F.max("place")).first()[0] or 0) + 1).bit_length()
    prefixes = _named_prefixes(turns, members, halvings, folder)

    found = prefixes.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.max("place").alias("depth"), F.count("*").alias("n_convs"))
    found = stage(found.join(_ends(prefixes), "name", "left"), f"{folder}/found")
    above = prefixes.join(turns, ["conv_id", "place"]).select("conv_id", (F.col("place") + 1).alias("depth"), F.col("name").alias("parent"), "words")
    parents = found.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = stage(found.join(above, ["conv_id", "depth"], "left").join(parents, "parent", "left"), f"{folder}/linked")
    children = linked.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = linked.join(children, ["conv_id", "depth"], "left").select(
        "name", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        F.coalesce((F.col("n_convs") - 1) * F.col("words"), F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    nodes = stage(nodes, f"{folder}/nodes")
    totals = _grafted(nodes, prefixes, halvings, folder).groupBy("conv_id", "depth").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    out = nodes.drop("name", "n_leaves", "saved_tokens").join(totals, ["conv_id", "depth"])
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _grafted(nodes: DataFrame, prefixes: DataFrame, halvings: int, folder: str) -> DataFrame:
    """What each node adds to itself and to every node above it: ``conv_id, depth, parent_conv_id, n_leaves, saved_tokens``."""
    key, sums = ("conv_id", "depth", "parent_conv_id"), ("n_leaves", "saved_tokens")
    on_way = nodes.select("name", F.col("conv_id").alias("node"), "parent_conv_id")
    # Only conversations that name a node carry totals upward; copies of earlier ones don't.
    paths = prefixes.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi").join(on_way, "name")
    paths = stage(paths.select(F.col("conv_id").alias("member"), F.col("place").alias("depth"), F.col("node").alias("conv_id"), "parent_conv_id"), f"{folder}/paths")
    parts = [nodes.select(*key, *sums)]
    for level in range(halvings):
        size = 2**level
        # Tops of the lower halves: their parents lie on the cut of a block of twice the size.
        tops = _union(parts).where((F.col("depth") - 1) % (2 * size) == size)
        below = tops.groupBy(F.col("parent_conv_id").alias("member"), ((F.col("depth") - 1) / size - 1).cast("long").alias("block")).agg(*(F.sum(c).alias(c) for c in sums))
        upper = paths.where("depth > 0").withColumn("block", F.floor((F.col("depth") - 1) / size))
        added = upper.join(below, ["member", "block"]).groupBy(*key).agg(*(F.sum(c).alias(c) for c in sums))
        parts.append(stage(added, f"{folder}/grafts{level}"))
    root = nodes.where("depth = 0").select(*key)
    below = _union(parts).where("depth = 1").groupBy(F.col("parent_conv_id").alias("conv_id")).agg(*(F.sum(c).alias(c) for c in sums))
    return _union([*parts, root.join(below, "conv_id").select(*key, *sums)])
