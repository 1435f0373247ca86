"""Token ids as compressed byte planes with a chunk index.

Ids of all documents form one stream in ascending ``doc_id`` order, cut into
chunks. A chunk is transposed into four byte planes (all lowest bytes, then all
second bytes, ...): the upper planes of small ids hardly vary, so each plane
compresses far better with zstandard than whole ids do. Chunks are rows of a
Parquet table, which any storage that Spark reaches can hold and whose writes
survive a lost executor. The chunk index tells where each chunk starts in the
stream, the document index where each document does.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.sources.store import stage

END_ID = 1
CHUNK_IDS = 1 << 16
CACHED_WORDS = 600_000
#: Latin letters come before this code point.
LATIN_END = 0x250
#: Marks that end a word and are encoded apart from its letters.
CLOSING = ".,;:!?#*$%&|<>"
PACKED = "part int, chunk int, n_ids long, planes array<binary>, place long, doc_id long, n_tokens long"


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer definition, by default the word-end BPE one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoder(definition: str):
    """The tokenizer, its model, how the model spells Latin letters, and a cache of encoded words."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    parts = json.loads(definition)["model"]
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in parts["merges"]]
    options = {k: v for k, v in parts.items() if k not in ("type", "vocab", "merges") and v is not None}
    # Only words met for the first time get here, so the model's own cache would cost more than it saves.
    model = models.BPE(parts["vocab"], merges, cache_capacity=0, **options)
    spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    spelling = {code: spelled.pre_tokenize_str(chr(code))[0][0] for code in range(0x80, LATIN_END)}
    return tokenizer, model, spelling, {}


def encoded_text(text: str | None, definition: str) -> np.ndarray:
    """Ids of a whole text without special tokens; null and empty texts have none.

    The tokenizer lower-cases, drops white space, never joins anything across it
    and cuts punctuation off letters, so each word is encoded once, then looked up.
    """
    tokenizer, model, spelling, cache = _encoder(definition)
    whole = text or ""
    if "Σ" not in whole and "İ" not in whole:  # their lower case depends on, or joins, what follows
        whole = whole.lower()
    words = whole.replace("\n", " ").split(" ")
    unknown = set(words).difference(cache)
    if unknown:
        if len(cache) > CACHED_WORDS:  # the first words met are the most frequent ones
            kept = dict(islice(cache.items(), CACHED_WORDS // 2))
            cache.clear()
            cache.update(kept)
            unknown = set(words).difference(cache)
        rest = []
        for word in unknown:
            letters = word.rstrip(CLOSING)
            plain = letters.isascii()
            # Latin letters in lower case are one piece that no normalisation changes, and marks after them another.
            if letters.isalpha() and (plain or max(letters) < chr(LATIN_END)) and letters == letters.lower():
                found = cache.get(letters) or array("i", [token.id for token in model.tokenize(letters if plain else letters.translate(spelling))]).tobytes()
                if mark := word[len(letters) :]:
                    if mark not in cache:
                        cache[mark] = array("i", tokenizer.encode(mark, add_special_tokens=False).ids).tobytes()
                    found += cache[mark]
                cache[word] = found
            else:
                rest.append(word)
        if rest:
            for word, found in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
                cache[word] = array("i", found.ids).tobytes()
    return np.frombuffer(b"".join(map(cache.__getitem__, words)), "<i4")


def pack(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of ids, lowest bytes first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return [zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    parts = [np.frombuffer(zstandard.ZstdDecompressor().decompress(p), np.uint8) for p in planes]
    return np.stack(parts, 1).reshape(-1).view("<u4")


def write_ids(documents: DataFrame, definition: str, folder: str) -> None:
    """Write the ids of ``doc_id, text`` as chunks, with an end id after every document, and both indexes.

    Texts are range-partitioned by ``doc_id``; each part encodes and packs its own
    stretch of the stream in one pass, holding one chunk at a time.
    """
    row = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("planes", pa.list_(pa.binary())), ("place", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, chunk, place = [], 0, 0, 0
        part = None

        def packed(ids: np.ndarray) -> dict:
            return {"part": part, "chunk": chunk, "n_ids": len(ids), "planes": pack(ids)}

        for batch in batches:
            rows = []
            for where, doc_id, text in zip(*(batch.column(c) for c in ("part", "doc_id", "text")), strict=True):
                part = where.as_py()
                own = np.append(encoded_text(text.as_py(), definition), np.int32(END_ID))
                rows.append({"part": part, "place": place, "doc_id": doc_id.as_py(), "n_tokens": len(own)})
                place += 1
                held.append(own)
                size += len(own)
                while size >= CHUNK_IDS:
                    stream = np.concatenate(held)
                    rows.append(packed(stream[:CHUNK_IDS]))
                    chunk += 1
                    held, size = [stream[CHUNK_IDS:]], size - CHUNK_IDS
            yield pa.RecordBatch.from_pylist(rows, row)
        if size:
            yield pa.RecordBatch.from_pylist([packed(np.concatenate(held))], row)

    spread = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    spread = spread.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    made = stage(spread.mapInArrow(write, PACKED), f"{folder}/chunks")
    for name, size in (("chunk", "n_ids"), ("place", "n_tokens")):
        index = made.where(F.col(name).isNotNull()).select("part", name, *(["doc_id"] if name == "place" else []), size)
        stage(_running_starts(index, name, size), f"{folder}/{name}_index")


def _running_starts(index: DataFrame, order: str, size: str) -> DataFrame:
    """Add ``first``: how much lies before each row, from totals per part and sums inside each part."""
    from pyspark.sql import Window

    totals = index.groupBy("part").agg(F.sum(size).alias("total"))
    # One row per part: their number follows the number of tasks, not of rows.
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    inside = F.sum(size).over(Window.partitionBy("part").orderBy(order)) - F.col(size)
    return index.withColumn("inside", inside).join(F.broadcast(before), "part").withColumn("first", F.col("before") + F.col("inside")).drop("before", "inside")


def read_ids(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read written ids back: ``doc_id, start, ids``, with ``start`` the number of ids before the document.

    Both indexes and the chunks of a part are merged by their place in the
    stream; a task unpacks one chunk after the other and cuts documents off.
    With ``as_bytes``, ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.parquet(f"{folder}/chunks").where("planes is not null").select("part", "chunk", "planes")
    chunks = chunks.join(spark.read.parquet(f"{folder}/chunk_index").select("part", "chunk", "first"), ["part", "chunk"])
    documents = spark.read.parquet(f"{folder}/place_index").select("part", "first", "place", "doc_id", "n_tokens")
    rows = chunks.drop("chunk").unionByName(documents, allowMissingColumns=True)
    out = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary() if as_bytes else pa.list_(pa.int32()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque[tuple[int, int, int]] = deque()
        held, at, part = np.empty(0, np.uint32), 0, None
        for batch in batches:
            ids, sizes, names, starts = [], [0], [], []
            for row in batch.to_pylist():
                if row["part"] != part:
                    held, part = held[:0], row["part"]
                if row["planes"] is None:
                    waiting.append((row["doc_id"], row["first"], row["n_tokens"]))
                else:
                    more = unpack(row["planes"])
                    at = row["first"] - len(held)
                    held = np.concatenate([held, more])
                while waiting and waiting[0][1] + waiting[0][2] <= at + len(held):
                    doc_id, first, size = waiting.popleft()
                    names.append(doc_id)
                    starts.append(first)
                    ids.append(held[first - at : first - at + size])
                    sizes.append(size)
                if waiting:
                    held, at = held[max(0, waiting[0][1] - at) :], max(at, waiting[0][1])
            if as_bytes:
                found = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
            else:
                flat = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32)
                found = pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), flat)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(starts, pa.int64()), found], schema=out)

    ordered = rows.repartition("part").sortWithinPartitions("part", "first", F.col("planes").isNull(), "place")
    return ordered.mapInArrow(cut, f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}")
