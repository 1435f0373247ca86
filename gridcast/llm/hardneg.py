"""Hard negatives for training embeddings, found by angular triangle filtering.

The angle between two vectors lies between the difference and the sum of their
angles to any third direction. Vectors are therefore stored in blocks of
neighbours with the least and greatest angle of a block to a few reference
directions, and its range of norms. For an anchor these give an interval for the
cosine and, times the norms, for the score of everything in a block, widened by
more than rounding can take away. Only blocks whose interval overlaps the window
of scores that an anchor still looks for are scored, in whole numbers.

Anchors are compared with all vectors, a bounded group of anchors at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import new_work_dir
from gridcast.sources.store import stage

#: Components are multiplied by this and rounded down.
STEPS = 256
#: Rows that reference directions are chosen from. They only affect speed.
SAMPLED = 2000
REFERENCES = 24
BLOCK_ROWS = 512
#: Most bytes of anchor vectors that one pass over all vectors compares, on average over the passes.
ANCHOR_BYTES = 16 << 20
NONE = -np.inf

BLOCK = "rows int, ids binary, labels binary, vectors binary, near binary, far binary, shortest double, longest double"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows ``id, label, vector`` that have all three and only finite components, in whole numbers."""
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * STEPS).cast("long"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.where("id is not null and label is not null and vector is not null").where(finite)
    return kept.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Angles of each vector to each reference direction, and norms; a zero vector is at right angles to all."""
    norms = np.sqrt((vectors * vectors).sum(1))
    cosines = (vectors @ references.T) / np.maximum(norms, 1e-300)[:, None]
    return np.arccos(np.clip(cosines, -1, 1)), norms


def reference_directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors of the sample that lie far from each other."""
    norms = np.sqrt((sample * sample).sum(1))
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen = [0]
    closest = units @ units[0]
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, units @ units[chosen[-1]])
    return units[chosen]


def blocks(rows: DataFrame, references: np.ndarray, folder: str) -> DataFrame:
    """Pack vectors into blocks of neighbours: sorted by their nearest reference and the angle to it."""
    width = references.shape[1]

    @F.arrow_udf("struct<nearest: int, angle: double>")
    def place(vectors: pa.Array) -> pa.Array:
        angles, _ = _angles(_matrix(vectors, width), references)
        return pa.StructArray.from_arrays([pa.array(angles.argmin(1).astype(np.int32)), pa.array(angles.min(1))], ["nearest", "angle"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
                vectors = _matrix(part.column("vector"), width)
                angles, norms = _angles(vectors, references)
                made.append({
                    "rows": len(ids), "ids": ids.tobytes(), "labels": labels.tobytes(), "vectors": _shortest(vectors),
                    "near": angles.min(0).tobytes(), "far": angles.max(0).tobytes(), "shortest": norms.min(), "longest": norms.max(),
                })
            yield pa.RecordBatch.from_pylist(made, _BLOCK_SCHEMA)

    placed = stage(rows.withColumn("at", place("vector")).select("id", "label", "vector", "at.*"), f"{folder}/placed")
    ordered = placed.repartitionByRange("nearest", "angle", "id").sortWithinPartitions("nearest", "angle", "id")
    return stage(ordered.select("id", "label", "vector").mapInArrow(pack, BLOCK), f"{folder}/blocks")


_BLOCK_SCHEMA = pa.schema([("rows", pa.int32()), *((c, pa.binary()) for c in ("ids", "labels", "vectors", "near", "far")), ("shortest", pa.float64()), ("longest", pa.float64())])


def _shortest(vectors: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold them, led by how many bytes each takes."""
    most = np.abs(vectors).max(initial=0)
    size = 2 if most < 2**15 else 4 if most < 2**31 else 8
    return bytes([size]) + vectors.astype(f"<i{size}").tobytes()


def _unpacked(packed: bytes, width: int) -> np.ndarray:
    return np.frombuffer(packed, f"<i{packed[0]}", offset=1).reshape(-1, width)


def score_bounds(angles: np.ndarray, norms: np.ndarray, near: np.ndarray, far: np.ndarray, shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Bounds for the scores of anchors, given by angles and norms, with all vectors of a block."""
    least = np.maximum(near - angles, angles - far).max(1).clip(0, np.pi)
    most = np.minimum(angles + far, 2 * np.pi - angles - near).min(1).clip(0, np.pi)
    high, low = np.cos(least), np.cos(most)
    slack = 1e-6 * norms * longest + 1
    return norms * np.where(low < 0, longest, shortest) * low - slack, norms * np.where(high > 0, longest, shortest) * high + slack


def scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as they fit 63 bits."""
    most = np.abs(anchors).max(initial=0) * float(np.abs(vectors).max(initial=0)) * anchors.shape[1]
    if most < 2**53:  # doubles hold every partial sum
        return anchors @ vectors.T.astype(float)
    return (anchors.astype(np.int64) @ vectors.T.astype(np.int64)).astype(np.int64)


class Best:
    """The first ``size`` candidates of each slot: higher scores first, then smaller ids."""

    def __init__(self, slots: int, size: int):
        self.size, self.floor = size, np.full(slots, NONE)
        self.slots, self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, slots: np.ndarray, found: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Offer a table of scores, one row per slot in ``slots``; only entries that ``fits`` marks count."""
        held = np.where(fits, found, NONE)
        if held.shape[1] > self.size:
            self.floor[slots] = np.maximum(self.floor[slots], np.partition(held, -self.size, 1)[:, -self.size])
        row, column = np.nonzero(fits & (held >= self.floor[slots][:, None]))
        if not len(row):
            return
        slot = np.concatenate([self.slots, slots[row]])
        score = np.concatenate([self.scores, found[row, column].astype(np.int64)])
        name = np.concatenate([self.ids, ids[column]])
        order = np.lexsort((name, -score, slot))
        slot, score, name = slot[order], score[order], name[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = rank < self.size
        self.slots, self.scores, self.ids = slot[kept], score[kept], name[kept]
        last = rank == self.size - 1
        self.floor[slot[last]] = score[last]


def _search(packed: DataFrame, wanted: Callable[[], tuple], size: int, same_label: bool) -> DataFrame:
    """The best rows of every slot in each task: ``slot, score, id``.

    ``wanted`` gives ids, labels and vectors of anchors, the reference directions,
    and for every slot its anchor and the window of scores it looks for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, references, owner, low, high = wanted()
        angles, norms = _angles(vectors, references)
        best = Best(len(owner), size)
        for batch in batches:
            for block in batch.to_pylist():
                near, far = (np.frombuffer(block[c]) for c in ("near", "far"))
                least, most = score_bounds(angles, norms, near, far, block["shortest"], block["longest"])
                open_ = np.flatnonzero((least[owner] <= high) & (most[owner] >= np.maximum(low, best.floor)))
                if not len(open_):
                    continue
                own_ids, own_labels = (np.frombuffer(block[c], np.int64) for c in ("ids", "labels"))
                own = _unpacked(block["vectors"], vectors.shape[1])
                for start in range(0, len(open_), BLOCK_ROWS):
                    slots = open_[start : start + BLOCK_ROWS]
                    anchors, back = np.unique(owner[slots], return_inverse=True)
                    found = scores(vectors[anchors], own)[back]
                    who = owner[slots]
                    fits = (labels[who][:, None] == own_labels) == same_label
                    fits &= (ids[who][:, None] != own_ids) & (found >= low[slots][:, None]) & (found <= high[slots][:, None])
                    best.add(slots, found, fits, own_ids)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best.slots, best.scores, best.ids)], ["slot", "score", "id"])

    return packed.mapInArrow(run, "slot long, score long, id long")


def _first(found: DataFrame, size: int) -> DataFrame:
    """Join the results of all tasks."""
    rank = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that score ``low`` to ``high`` percent as much.

    ``vectors`` has ``id, label, vector``; ``is_anchor`` is a condition on ``id``.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Scores are inner products of whole numbers (components times
    ``STEPS``, rounded down); equal scores rank by id. Rows with a null id or label,
    a null vector or a component that isn't a finite number take no part. Shorter
    vectors count as if they ended in zeros. A repeated anchor counts once (its
    least label and vector) and other rows as often as they occur. Scores must fit
    63 bits. Without anchors, positives or negatives there are no rows.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "hard-negatives")
    rows = usable(vectors)
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    anchors = stage(anchors, f"{folder}/anchors")
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    sample = rows.select("id", "vector").orderBy(F.xxhash64("id"), "vector").limit(SAMPLED).toArrow().column("vector").combine_chunks()
    references = reference_directions(_matrix(sample, width)) if count else np.eye(1, width)
    packed = blocks(rows, references, folder)
    groups = -(-anchors.count() * width * 8 // ANCHOR_BYTES)
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = spark.createDataFrame([], out)
    for group in range(groups):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).orderBy("id").toArrow()
        if own.num_rows:
            made = _for_anchors(packed, own, references, positives, negatives, low, high, f"{folder}/{group}")
            made.write.mode("append").parquet(f"{folder}/result")
            result = spark.read.schema(out).parquet(f"{folder}/result")
    return result


def _for_anchors(packed: DataFrame, anchors: pa.Table, references: np.ndarray, positives: int, negatives: int, low: int, high: int, folder: str) -> DataFrame:
    """Hard negatives of one group of anchors, in two passes over all blocks."""
    spark = packed.sparkSession
    ids, labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
    shared = spark.sparkContext.broadcast((ids, labels, _matrix(anchors.column("vector").combine_chunks(), references.shape[1]), references))
    everything = np.full(len(ids), np.inf)

    def all_rows() -> tuple:
        return (*shared.value, np.arange(len(everything)), -everything, everything)

    near = stage(_first(_search(packed, all_rows, positives, True), positives), f"{folder}/positives")
    # At most ``positives`` rows for each anchor of the group.
    chosen = near.orderBy("slot", "rank").toArrow()
    owner, score = chosen.column("slot").to_numpy(), chosen.column("score").to_numpy()
    windows = spark.sparkContext.broadcast((owner, -(-low * score // 100), high * score // 100))
    found = _first(_search(packed, lambda: (*shared.value, *windows.value), negatives, False), negatives)
    pairs = pa.table({"slot": np.arange(len(owner)), "anchor_id": ids[owner], "positive_id": chosen.column("id").to_numpy(), "positive_score": score})
    return found.select("slot", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        F.broadcast(spark.createDataFrame(pairs)), "slot"
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
