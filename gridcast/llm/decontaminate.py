"""Benchmark passages in documents: a prefix-filtered join of word windows.

An occurrence of a window holds all of its words, so it holds the rarest one.
Word counts over all documents order the words of every benchmark window by
rarity; the rarest is its prefix, the only word looked up. A document word that
is the prefix of a window fixes where that window would have to lie (position
bound) and whether the document is long enough there (length bound). What is
left is compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import ASCII_LOWER
from gridcast.session import new_work_dir
from gridcast.sources.store import stage

WINDOW_WORDS = 10
#: About so much benchmark text is looked for in one pass over the documents; more items take more passes.
CHARS_PER_PASS = 4_000_000

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_TO_WORDS = bytes(ASCII_LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def with_words(items: DataFrame, least: int) -> DataFrame:
    """The items with at least ``least`` words, counted as :func:`words_of` does."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(words_of(text.as_py())) for text in texts], pa.int64())

    return items.where(count("text") >= least)


def word_counts(texts: DataFrame, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs over all texts; words that never occur are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(filter(wanted.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.toLocalIterator()}


class WindowIndex:
    """Windows of some benchmark items by their rarest word."""

    def __init__(self, items: list[tuple[int, str | None]], counts: dict[bytes, int], window_words: int = WINDOW_WORDS):
        self.by_prefix: dict[bytes, dict[tuple[int, tuple[bytes, ...]], list[int]]] = defaultdict(dict)
        for item_id, text in items:
            words = words_of(text)
            size = min(window_words, len(words))
            for first in range(len(words) - size + 1 if size else 0):
                window = tuple(words[first : first + size])
                rarity = [counts.get(word, 0) for word in window]
                if min(rarity):
                    at = rarity.index(min(rarity))
                    owners = self.by_prefix[window[at]].setdefault((at, window), [])
                    if not owners or owners[-1] != item_id:
                        owners.append(item_id)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word ranges of all occurrences, and the items that they come from."""
        ranges, items = [], set()
        find = self.by_prefix.get
        for place, windows in [(i, found) for i, found in enumerate(map(find, words)) if found]:
            for (at, window), owners in windows.items():
                first, last = place - at, place - at + len(window)
                if first >= 0 and last <= len(words) and tuple(words[first:last]) == window:
                    ranges.append((first, last))
                    items.update(owners)
        return ranges, items


def benchmark_hits(documents: DataFrame, items: DataFrame, into: str = "hits") -> DataFrame:
    """``documents`` with a struct ``into``: ``n_words, ranges, item_ids``.

    A window is ten consecutive words of an item, or the whole item if it is
    shorter; ``ranges`` holds merged word ranges (end exclusive) covered by
    occurrences of windows. Texts and items without words match nothing.
    ``items`` has ``item_id, text``; it is dealt out over as many passes as its
    size asks for, each written before the next, so what a task holds stays bounded.
    Items without an ``item_id`` count as one.
    """
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-total // CHARS_PER_PASS) or 1
    hits = "struct<n_words: long, ranges: array<struct<first: int, last: int>>, item_ids: array<long>>"
    out = documents.withColumn(into, F.lit(None).cast(hits))
    folder = new_work_dir(documents.sparkSession, "benchmark-passes")
    for part in range(passes):
        if part:
            out = stage(out, f"{folder}/{part}")
        chosen = items.select("item_id", "text").where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part)
        held = [(r.item_id, r.text) for r in chosen.toLocalIterator()]
        counts = word_counts(documents, frozenset(word for _, text in held for word in words_of(text)))
        out = out.withColumn(into, _searched(WindowIndex(held, counts), hits)("text", into))
    return out


def _searched(index: WindowIndex, kind: str):
    @F.arrow_udf(kind)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, earlier in zip(texts, before.to_pylist(), strict=True):
            words = words_of(text.as_py())
            ranges, items = index.search(words)
            if earlier:
                ranges += [(r["first"], r["last"]) for r in earlier["ranges"]]
                items.update(earlier["item_ids"])
            merged: list[list[int]] = []
            for first, last in sorted(ranges):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], last)
                else:
                    merged.append([first, last])
            rows.append({"n_words": len(words), "ranges": [{"first": a, "last": b} for a, b in merged], "item_ids": sorted(items, key=lambda i: (i is None, i))})
        span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("ranges", pa.list_(span)), ("item_ids", pa.list_(pa.int64()))]))

    return search.asNondeterministic()


def contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document with its words, hit words and items (see :func:`benchmark_hits`)."""
    found = benchmark_hits(documents.select("doc_id", "text"), items).select("doc_id", "hits.*")
    n_hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"])
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
