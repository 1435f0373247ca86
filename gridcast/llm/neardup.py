"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures, confirmed on full shingle sets.

Documents with equal shingle sets form one class, and only classes are
compared. A signature has ``CHUNKS`` chunks of ``CHUNK_VALUES`` values of 16
bits. Two signatures that differ in at most ``2 * CHUNKS - 1`` values have, by
the pigeonhole principle, a chunk with at most one difference; each chunk is
therefore indexed once for every value left out, and such pairs always meet.
For a Jaccard similarity of 0.8 a pair fails to meet with a probability below
one in 100,000.

Classes that meet and agree in enough values are joined to families, and all
pairs of a family are compared on their full sets. Pairs are never written:
a task gets a block of a bucket or family and returns one edge per member, and
large buckets and families are dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import EDGE, components
from gridcast.llm.words import ASCII_LOWER, mix, span_hashes, window_hashes, word_spans
from gridcast.session import new_work_dir
from gridcast.sources.store import stage

SHINGLE_WORDS = 4
CHUNKS, CHUNK_VALUES = 9, 5
VALUES = CHUNKS * CHUNK_VALUES
#: Signatures that agree in fewer values are not compared further; at a similarity of 0.8 that misses one pair in 100,000.
LEAST_AGREEING = 24
BLOCK_MEMBERS = 1500
SLICE = 1 << 16

#: Multiplying by an odd number permutes the 32-bit integers.
_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**32, VALUES, dtype=np.uint32)[:, None] | np.uint32(1)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` lower-cased words; a shorter text is one shingle, no words none."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER), np.uint8)
    words = span_hashes(data, *word_spans(data))
    found = np.sort(window_hashes(words, max(1, min(size, len(words)))))
    return found[np.diff(found, prepend=~found[:1]) != 0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value that each of several permutations gives the set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(VALUES, np.iinfo(np.uint32).max)
    for i in range(0, len(values), SLICE):
        low = np.minimum(low, (values[None, i : i + SLICE] * _MULTIPLIERS).min(1))
    return (mix(low.astype(np.uint64)) >> np.uint64(40)).astype("<u2")


def sketched(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``struct<n_shingles, low, high, signature>``: size, 128-bit fingerprint and signature of a text's shingle set."""

    @F.arrow_udf("struct<n_shingles: long, low: long, high: long, signature: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, lows, highs, signatures = [], [], [], []
        for text in texts:
            shingles = shingle_set(text.as_py(), shingle_words)
            sizes.append(len(shingles))
            lows.append(int(shingles.sum().astype(np.int64)))
            highs.append(int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum().astype(np.int64)))
            signatures.append(signature(shingles).tobytes())
        arrays = [*(pa.array(x, pa.int64()) for x in (sizes, lows, highs)), pa.array(signatures, pa.binary())]
        return pa.StructArray.from_arrays(arrays, ["n_shingles", "low", "high", "signature"])

    return sketch.asNondeterministic()(text)


def index_keys(signatures: Column) -> Column:
    """Per signature, one key for every chunk and value left out of it."""

    @F.arrow_udf("array<long>")
    def keys(rows: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(rows.to_pylist()), "<u2").reshape(-1, CHUNKS, CHUNK_VALUES).astype(np.uint64)
        found = np.empty((len(values), CHUNKS, CHUNK_VALUES), np.uint64)
        for left_out in range(CHUNK_VALUES):
            packed = np.zeros(values.shape[:2], np.uint64)
            for k in range(CHUNK_VALUES):
                if k != left_out:
                    packed = (packed << np.uint64(16)) | values[:, :, k]
            tag = mix(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_VALUES) + np.uint64(left_out + 1))
            found[:, :, left_out] = mix(packed ^ tag)
        bounds = np.arange(len(values) + 1, dtype=np.int32) * VALUES
        return pa.ListArray.from_arrays(bounds, found.reshape(-1).astype(np.int64))

    return keys(signatures)


def _stars(linked: np.ndarray, members: np.ndarray) -> tuple[list[int], list[int]]:
    """Edges from every member to the smallest member that it reaches over ``linked``."""
    open_, nodes, roots = np.ones(len(members), bool), [], []
    for first in np.argsort(members).tolist():
        if not open_[first]:
            continue
        open_[first] = False
        front = [first]
        while front:
            near = np.flatnonzero(linked[front.pop()] & open_)
            open_[near] = False
            front.extend(near.tolist())
            nodes.extend(members[near].tolist())
            roots.extend([int(members[first])] * len(near))
    return nodes, roots


def _signatures_agree(payloads: list[bytes]) -> np.ndarray:
    values = np.frombuffer(b"".join(payloads), "<u2").reshape(len(payloads), VALUES)
    agreeing = np.zeros((len(values), len(values)), np.uint8)
    for column in values.T:
        agreeing += column[:, None] == column[None, :]
    return agreeing >= LEAST_AGREEING


def _sets_overlap(payloads: list[bytes]) -> np.ndarray:
    """Which sets share at least 80 % of their union."""
    sets = [np.frombuffer(p, "<u8") for p in payloads]
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.diag(sizes)
        common[0, 1] = common[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rows = np.repeat(np.arange(len(sets)), sizes)
        shared = uses[column] > 1
        number = np.cumsum(uses > 1) - 1
        column, rows = number[column[shared]], rows[shared]
        order = np.argsort(column, kind="stable")
        column, rows = column[order], rows[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int((uses > 1).sum()), 2048):
            a, b = np.searchsorted(column, (first, first + 2048))
            part = np.zeros((len(sets), 2048), np.float32)
            part[rows[a:b], column[a:b] - first] = 1
            common += part @ part.T
    return 100 * common >= 80 * (sizes[:, None] + sizes[None, :] - common)


def links_in_groups(rows: DataFrame, compare: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Edges ``node, root`` that connect the members of each ``group`` that ``compare`` links.

    ``rows`` has ``group, member, payload, n`` with n the size of the group.
    Groups above BLOCK_MEMBERS are cut into blocks and every pair of blocks is
    one unit of work, so all pairs are compared and no task holds a large group.
    """
    cut = rows.withColumn("blocks", F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int"))
    cut = cut.withColumn("block", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 2, F.lit(0)))).alias("other")
    dealt = cut.select("group", "member", "payload", "block", "blocks", other)
    partner = F.when(F.col("blocks") == 1, F.col("block")).otherwise(F.pmod(F.col("block") + F.col("other") + 1, F.col("blocks")))
    dealt = dealt.select("group", "member", "payload", F.least("block", partner).alias("a"), F.greatest("block", partner).alias("b"))
    unit = ["group", "a", "b"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        members: list[int] = []
        payloads: list[bytes] = []
        nodes: list[int] = []
        roots: list[int] = []

        def close() -> None:
            if len(members) > 1:
                n, r = _stars(compare(payloads), np.array(members))
                nodes.extend(n)
                roots.extend(r)
            members.clear()
            payloads.clear()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["node", "root"])
            nodes.clear()
            roots.clear()
            return out

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (*unit, "member", "payload")]
            for *key, member, payload in zip(*columns, strict=True):
                if key != held:
                    close()
                    held = key
                members.append(member)
                payloads.append(payload)
            yield flush()
        close()
        yield flush()

    return dealt.repartition(*unit).sortWithinPartitions(*unit).mapInArrow(link, EDGE)


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents whose sets of shingles of ``shingle_words`` words overlap by 80 % of their union
    are linked; ``component_id`` is the smallest ``doc_id`` reachable over
    links, and the document with that id is the one kept. Null, empty and
    wordless texts have no shingles and are linked with nothing.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    sketches = stage(documents.select("doc_id", sketched(F.col("text"), shingle_words).alias("s")).select("doc_id", "s.*"), f"{folder}/sketches")
    same = ["n_shingles", "low", "high"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("member"), F.min("signature").alias("payload"))
    classes = stage(classes, f"{folder}/classes")

    keys = classes.select("member", F.explode(index_keys(F.col("payload"))).alias("group"))
    crowded = keys.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    buckets = keys.join(crowded, "group").join(classes.select("member", "payload"), "member")
    families = components(links_in_groups(buckets, _signatures_agree), f"{folder}/families")

    @F.arrow_udf("binary")
    def full_set(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), shingle_words).astype("<u8").tobytes() for t in texts], pa.binary())

    sizes = families.groupBy("root").agg(F.count("*").alias("n"))
    members = families.join(sizes, "root").select(F.col("node").alias("member"), F.col("root").alias("group"), "n")
    # Always dealt out by key: the families of a large corpus are no table to send to every task.
    texts = documents.select(F.col("doc_id").alias("member"), "text").join(members.hint("merge"), "member")
    sets = texts.select("group", "member", full_set(F.col("text")).alias("payload"), "n")
    found = components(links_in_groups(sets, _sets_overlap), f"{folder}/components")

    roots = classes.join(found.withColumnRenamed("node", "member"), "member", "left")
    roots = roots.select(*same, F.coalesce("root", "member").alias("found"))
    out = sketches.join(roots, same, "left").withColumn("component_id", F.coalesce("found", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
