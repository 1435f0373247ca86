"""Token counts of whole texts for byte-level BPE vocabularies, without making the tokens.

Pre-tokens of many texts lie side by side in flat arrays of symbols. In every
round each pre-token joins all places where its pair of lowest rank occurs, all
pre-tokens at once. A merge removes one symbol, so a text has as many tokens as
bytes less merges. Pre-tokens too long for that (text without blanks) are merged
rank by rank through a queue that holds all places of a rank together.

Merging every place of a pair at once gives the usual result only if no merge can
make a pair that ranks before it; this holds for trained vocabularies and is
checked when one is loaded.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.llm.bpe import piece_starts, stretches

CHUNK_CHARS = 1 << 19
#: Pre-tokens of more bytes go through the queue; shorter ones need at most so many rounds.
LONG_PIECE = 64
NEVER = np.int32(2**31 - 1)


def read_definition(path: str | None = None) -> str:
    """A tokenizer definition, by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> list[str]:
    """How a vocabulary file spells each byte: printable Latin-1 as itself, the others from code point 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class Counter:
    """The merges of one vocabulary as arrays: which pairs join, in which order, into what."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model, split = tokenizer["model"], tokenizer["pre_tokenizer"]
        plain = split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not tokenizer["normalizer"]
        if not plain or model["type"] != "BPE" or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError("token counts need a plain byte-level BPE definition")
        added = [t for t in tokenizer["added_tokens"] if t["content"]]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added):
            raise ValueError("added tokens with blanks or that need word ends are not supported")
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, names))) if names else None
        ids = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right, self.joined = (np.array([ids[token] for token in side], np.int64) for side in (*zip(*pairs, strict=True), ["".join(p) for p in pairs]))
        made_at = np.full(max(ids.values()) + 1, -1)
        made_at[self.joined[::-1]] = np.arange(len(pairs))[::-1]
        if (np.maximum(made_at[left], made_at[right]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge comes before one that it builds on")
        self.width = np.int64(len(made_at))
        order = np.argsort(left * self.width + right, kind="stable")
        self.keys, self.order = (left * self.width + right)[order], order.astype(np.int32)
        self.bytes = np.array([ids[letter] for letter in _byte_letters()], np.int64)
        self.byte_pairs = self.ranks(np.repeat(self.bytes, 256), np.tile(self.bytes, 256)).reshape(256, 256)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, NEVER for those that don't join."""
        wanted = left * self.width + right
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[found] == wanted, self.order[found], NEVER)

    def merges(self, data: np.ndarray, lengths: np.ndarray, owners: np.ndarray, n_owners: int) -> np.ndarray:
        """Merges made for each owner in pre-tokens whose bytes lie end to end in ``data``."""
        out = np.zeros(n_owners, np.int64)
        firsts = np.cumsum(lengths) - lengths
        ranks = np.full(len(data), NEVER)
        ranks[:-1] = self.byte_pairs[data[:-1], data[1:]]
        ranks[firsts + lengths - 1] = NEVER
        symbols = self.bytes[data]
        while len(lengths):
            lowest = np.minimum.reduceat(ranks, firsts)
            more = lowest < NEVER
            if not more.all():
                kept = np.repeat(more, lengths)
                symbols, ranks, lengths, owners, lowest = symbols[kept], ranks[kept], lengths[more], owners[more], lowest[more]
                if not len(lengths):
                    break
            piece = np.repeat(np.arange(len(lengths)), lengths)
            at = _apart(np.flatnonzero(ranks == lowest[piece]))
            symbols[at] = self.joined[ranks[at]]
            made = np.bincount(piece[at], minlength=len(lengths))
            out += np.bincount(owners, weights=made, minlength=n_owners).astype(np.int64)
            ranks[at] = ranks[at + 1]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols, ranks, lengths = symbols[kept], ranks[kept], lengths - made
            firsts = np.cumsum(lengths) - lengths
            at -= np.arange(len(at))
            ends = np.zeros(len(symbols) + 1, bool)
            ends[firsts] = ends[-1] = True
            changed = np.concatenate([at[~ends[at + 1]], at[~ends[at]] - 1])
            ranks[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        return out

    def merges_by_rank(self, data: np.ndarray) -> int:
        """Merges made in one long pre-token, all places of the lowest rank at a time."""
        size = len(data)
        symbols, after, before = self.bytes[data], np.arange(1, size + 1), np.arange(-1, size)
        ranks = np.full(size + 1, NEVER)
        ranks[: size - 1] = self.byte_pairs[data[:-1], data[1:]]
        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def wait(at: np.ndarray) -> None:
            at = at[ranks[at] < NEVER]
            at = at[np.argsort(ranks[at], kind="stable")]
            cuts = np.flatnonzero(np.diff(ranks[at])) + 1
            for group in np.split(at, cuts) if len(at) else ():
                rank = int(ranks[group[0]])
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(queue, rank)
                places[rank].append(group)

        wait(np.arange(size - 1))
        made = 0
        while queue:
            rank = heapq.heappop(queue)
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[ranks[at] == rank]
            at = at[_apart(np.arange(len(at)), np.r_[False, after[at[:-1]] == at[1:]])] if len(at) else at
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = self.joined[rank]
            after[at] = after[gone]
            before[after[gone]] = at
            ranks[gone] = NEVER
            made += len(at)
            changed = np.unique(np.concatenate([at, before[at]]))
            changed = changed[changed >= 0]
            right = after[changed]
            inside = right < size
            ranks[changed] = NEVER
            ranks[changed[inside]] = self.ranks(symbols[changed[inside]], symbols[right[inside]])
            wait(changed)
        return made

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; strings of added tokens inside a text are one token each."""
        parts, owner = texts, np.arange(len(texts))
        marks = np.zeros(len(texts), np.int64)
        if self.added and any(map(self.added.search, texts)):
            cut = [self.added.split(text) for text in texts]
            marks = np.fromiter(map(len, cut), np.int64, len(cut)) - 1
            parts, owner = [part for own in cut for part in own], np.repeat(owner, marks + 1)
        joined = "\0".join(parts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        data = np.frombuffer(joined.encode(), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        at = np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))  # bytes up to and with each character
        starts = piece_starts(codes, ends)
        part = np.searchsorted(ends, starts)
        firsts = np.r_[0, at][starts]
        lengths = np.diff(firsts, append=len(data))
        lengths[starts == ends[part]] = 0  # the end marks
        out = np.bincount(owner[part], weights=lengths, minlength=len(texts)).astype(np.int64) + marks
        short = (lengths > 1) & (lengths <= LONG_PIECE)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[firsts[short]] += 1
        inside[firsts[short] + lengths[short]] -= 1
        out -= self.merges(data[np.cumsum(inside[:-1]).astype(bool)], lengths[short], owner[part[short]], len(texts))
        for i in np.flatnonzero(lengths > LONG_PIECE):
            out[owner[part[i]]] -= self.merges_by_rank(data[firsts[i] : firsts[i] + lengths[i]])
        return out


def _apart(places: np.ndarray, touching: np.ndarray | None = None) -> np.ndarray:
    """Every other one of places that touch the one before, as in a run of the same symbol: merges don't overlap."""
    touching = np.r_[False, np.diff(places) == 1] if touching is None else touching
    if not touching.any():
        return places
    number = np.arange(len(places))
    return places[(number - np.maximum.accumulate(np.where(touching, 0, number))) % 2 == 0]


@functools.lru_cache(maxsize=2)
def _counter(definition: str) -> Counter:
    return Counter(definition)


def token_count(text: Column, definition: str) -> Column:
    """Tokens of the whole text as a long, 0 for a null or empty text; ``definition`` is a tokenizer's JSON.

    Counts equal those of an encoder without begin and end tokens; the strings of
    added tokens count as one token where they occur in a text. Memory is bounded
    for texts of any length that have single blanks now and then.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(definition)
        out = np.zeros(len(texts), np.int64)
        waiting, owners, size = [], [], 0

        def add_up() -> None:
            np.add.at(out, owners, counter.count(waiting))

        for i, text in enumerate(texts):
            for stretch in stretches(text.as_py() or "", CHUNK_CHARS):
                waiting.append(stretch)
                owners.append(i)
                size += len(stretch) + 1
                if size > CHUNK_CHARS:
                    add_up()
                    waiting, owners, size = [], [], 0
        if waiting:
            add_up()
        return pa.array(out)

    return count(text)
