"""Byte-level BPE encoding and decoding of whole texts.

Token boundaries before merging follow the usual byte-level split rule:
English contractions, then runs of letters, digits or other signs with one
optional leading space, then white space that leaves its last character to the
next run. They are found without a regular expression: every character gets a
class, every class is a transition function over a few automaton states, and
because composing functions is associative, the state at each character comes
from a blocked prefix scan over whole arrays.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import itertools
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LETTER, NUMBER, SIGN, BLANK, SPACE, SHORT, LONG, END = range(8)
#: States: outside any run, in a run of each kind, contraction letters still to come, contraction just ended.
OUTSIDE, IN_LETTERS, IN_NUMBERS, IN_SIGNS, AFTER_BLANK, AFTER_SPACE, ONE_MORE, TWO_MORE, ENDED = range(9)
UNICODE_SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
CHUNK_CHARS = 1 << 19
CACHED_PIECES = 300_000
LONG_PIECE = 64
#: Times LONG_PIECE bytes, it must stay below 2**24.
MERGED_AT_ONCE = 100_000
NO_RANK = 1 << 30
#: A single blank between other characters starts a piece whatever surrounds it.
_SEAM = re.compile(r"(?<=\S) (?=\S)")


def _next_state(symbol: int, state: int) -> int:
    if symbol == LETTER:
        return {TWO_MORE: ONE_MORE, ONE_MORE: ENDED}.get(state, IN_LETTERS)
    if symbol in (SHORT, LONG):
        if state in (IN_SIGNS, AFTER_SPACE):
            return IN_SIGNS
        return ONE_MORE if symbol == SHORT else TWO_MORE
    return {NUMBER: IN_NUMBERS, SIGN: IN_SIGNS, BLANK: AFTER_BLANK, SPACE: AFTER_SPACE, END: OUTSIDE}[symbol]


def _starts_piece(symbol: int, state: int) -> bool:
    joined = {
        LETTER: (IN_LETTERS, AFTER_SPACE, ONE_MORE, TWO_MORE),
        NUMBER: (IN_NUMBERS, AFTER_SPACE),
        SIGN: (IN_SIGNS, AFTER_SPACE),
        SHORT: (IN_SIGNS, AFTER_SPACE),
        LONG: (IN_SIGNS, AFTER_SPACE),
        BLANK: (AFTER_BLANK, AFTER_SPACE),
        SPACE: (AFTER_BLANK, AFTER_SPACE),
        END: (),
    }
    return state not in joined[symbol]


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transition functions closed under composition: what each does to a state, their products, and piece starts."""
    functions = [tuple(_next_state(symbol, state) for state in range(9)) for symbol in range(8)]
    known = {f: i for i, f in enumerate(functions)}
    assert len(known) == 8
    done = 0
    while done < len(functions):
        first = functions[done]
        done += 1
        for second in functions[:8]:
            both = tuple(second[s] for s in first)
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
    products = np.array([[known[tuple(b[s] for s in a)] for b in functions] for a in functions], np.uint8)
    starts = np.array([[_starts_piece(symbol, state) for state in range(9)] for symbol in range(8)])
    return np.array(functions, np.uint8), products, starts


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space, plain space or any other sign."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    table[list(UNICODE_SPACES)] = BLANK
    table[0x20] = SPACE
    return table


def _scan(functions: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Compose each prefix of a sequence of transition functions: within blocks side by side, then over the blocks."""
    count = len(functions)
    if count <= 64:
        out = functions.copy()
        for i in range(1, count):
            out[i] = products[out[i - 1], functions[i]]
        return out
    width = min(256, int(count**0.5))
    height = -(-count // width)
    padded = np.zeros(width * height, np.uint8)
    padded[:count] = functions
    block = np.ascontiguousarray(padded.reshape(height, width).T)
    for i in range(1, width):
        block[i] = products[block[i - 1], block[i]]
    before = _scan(block[-1], products)
    block[:, 1:] = products[before[:-1], block[:, 1:]]
    return np.ascontiguousarray(block.T).reshape(-1)[:count]


def piece_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces start in code points of texts laid end to end, each closed by one end mark at ``ends``."""
    effects, products, starts = _automaton()
    symbols = character_classes()[codes]
    symbols[ends] = END
    quotes = np.flatnonzero(codes[:-1] == 39)
    if len(quotes):
        after = codes[quotes + 1]
        second = codes[np.minimum(quotes + 2, len(codes) - 1)]
        short = np.isin(after, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for pair in ("re", "ve", "ll"):
            long |= (after == ord(pair[0])) & (second == ord(pair[1]))
        symbols[quotes[short]] = SHORT
        symbols[quotes[long]] = LONG
        symbols[ends] = END
    states = np.zeros(len(codes), np.uint8)
    states[1:] = effects[_scan(symbols, products)[:-1], OUTSIDE]
    begins = starts[symbols, states]
    blank = (symbols == BLANK) | (symbols == SPACE)
    begins[1:-1] |= blank[1:-1] & blank[:-2] & ~blank[2:] & (symbols[2:] != END)
    return np.flatnonzero(begins)


class Vocabulary:
    """Merge ranks of a byte-level vocabulary with the bytes of every id in one flat array."""

    def __init__(self, ranks_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        find = self.ranks.get
        joins = sorted(
            (find(token[:cut]) << 24 | find(token[cut:]), rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        )
        self.pair_keys, self.pair_values = np.array(joins, np.int64).reshape(-1, 2).T.copy()
        self.cache: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Little-endian ids of many distinct pieces, merged side by side.

        In each step every unfinished piece joins its neighbouring pair of
        lowest rank, leftmost first. Ids lie in one flat array; ``pairs`` holds
        the rank of each id with the next one of its piece.
        """
        out = [b""] * len(pieces)
        open_ = []
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[i] = np.array(self._merge_long(piece), "<u4").tobytes()
            else:
                open_.append(i)
        if not open_:
            return out
        owners = np.array(open_)
        lengths = np.fromiter((len(pieces[i]) for i in open_), np.int64, len(open_))
        ids = self.single[np.frombuffer(b"".join(pieces[i] for i in open_), np.uint8)]
        firsts = np.cumsum(lengths) - lengths
        pairs = np.full(len(ids), NO_RANK)
        pairs[:-1] = self.pair_ranks(ids[:-1], ids[1:])
        pairs[firsts + lengths - 1] = NO_RANK
        while len(owners):
            lowest = np.minimum.reduceat((pairs << 24) | np.arange(len(pairs)), firsts)
            more = (lowest >> 24) < NO_RANK
            if not more.all():
                kept = np.repeat(more, lengths)
                done = ids[~kept].astype("<u4").tobytes()
                ends = (4 * np.cumsum(lengths[~more])).tolist()
                for owner, a, b in zip(owners[~more].tolist(), [0, *ends], ends, strict=False):
                    out[owner] = done[a:b]
                moved = np.cumsum(kept) - 1
                ids, pairs, owners, lengths, lowest = ids[kept], pairs[kept], owners[more], lengths[more], lowest[more]
                at = moved[lowest & 0xFFFFFF]
            else:
                at = lowest & 0xFFFFFF
            if not len(owners):
                break
            ids[at] = lowest >> 24
            pairs[at] = pairs[at + 1]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, pairs = ids[kept], pairs[kept]
            at = at - np.arange(len(at))
            lengths = lengths - 1
            firsts = np.cumsum(lengths) - lengths
            right = at[at < firsts + lengths - 1]
            pairs[right] = self.pair_ranks(ids[right], ids[right + 1])
            left = at[at > firsts] - 1
            pairs[left] = self.pair_ranks(ids[left], ids[left + 1])
        return out

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two ids spell together, NO_RANK if there is none."""
        wanted = (left << 24) | right
        found = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[found] == wanted, self.pair_values[found], NO_RANK)

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges with a queue, so that a piece of any length takes n log n steps."""
        count = len(piece)
        ends, before = list(range(1, count + 1)), list(range(-1, count - 1))

        def rank(left: int) -> int:
            right = ends[left]
            return self.ranks.get(piece[left : ends[right]], NO_RANK) if right < count else NO_RANK

        best = [rank(i) for i in range(count)]
        queue = [(r, i) for i, r in enumerate(best) if r < NO_RANK]
        heapq.heapify(queue)
        while queue:
            found, left = heapq.heappop(queue)
            if best[left] != found:
                continue
            right = ends[left]
            ends[left] = ends[right]
            best[right] = -1
            if ends[left] < count:
                before[ends[left]] = left
            for i in (left, before[left]):
                if i >= 0:
                    best[i] = rank(i)
                    if best[i] < NO_RANK:
                        heapq.heappush(queue, (best[i], i))
        ids, at = [], 0
        while at < count:
            ids.append(self.ranks[piece[at : ends[at]]])
            at = ends[at]
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many belong to each text."""
        joined = "\0".join(texts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        starts = piece_starts(codes, ends)
        at = starts.tolist()
        pieces = [joined[a:b] for a, b in zip(at, [*at[1:], len(joined)], strict=True)]
        closing = np.searchsorted(starts, ends)
        for i in closing.tolist():
            pieces[i] = ""
        cache = self.cache
        if len(cache) > CACHED_PIECES:  # the first pieces met are the most frequent ones
            kept = dict(itertools.islice(cache.items(), CACHED_PIECES // 2))
            cache.clear()
            cache.update(kept)
        cache[""] = b""
        unknown = list(set(pieces).difference(cache))
        for i in range(0, len(unknown), MERGED_AT_ONCE):
            some = unknown[i : i + MERGED_AT_ONCE]
            cache.update(zip(some, self.merge([p.encode("utf-8", "surrogatepass") for p in some]), strict=True))
        parts = list(map(cache.__getitem__, pieces))
        for piece in unknown:
            if len(piece) > LONG_PIECE:
                del cache[piece]
        sizes = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))) // 4
        return np.frombuffer(b"".join(parts), "<u4"), np.diff(sizes[closing], prepend=0)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """First byte of each id in the text that the ids spell."""
        lengths = self.lengths[ids]
        return np.cumsum(lengths) - lengths

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes that ids spell, gathered at once from the flat vocabulary."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        places = np.repeat(self.firsts[ids] - offsets, lengths)
        return self.bytes[places + np.arange(len(places))].tobytes()


@functools.lru_cache(maxsize=4)
def _vocabulary(ranks_file: bytes) -> Vocabulary:
    return Vocabulary(ranks_file)


def read_ranks(path: str | None = None) -> bytes:
    """A file of merge ranks, by default the English one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def stretches(text: str, most: int) -> Iterator[str]:
    """Cut a text of more than ``most`` characters into stretches that can be encoded apart."""
    at = 0
    while len(text) - at > most and (seam := _SEAM.search(text, at + most)):
        yield text[at : seam.start()]
        at = seam.start()
    yield text[at:]


def _chunks(texts: list[str]) -> list[list[str]]:
    """Cut a list of texts so that only a single long text exceeds CHUNK_CHARS."""
    out, size = [[]], 0
    for text in texts:
        if size and size + len(text) > CHUNK_CHARS:
            out.append([])
            size = 0
        out[-1].append(text)
        size += len(text) + 1
    return out


def encoded(text: Column, ranks_file: bytes) -> Column:
    """``struct<ids: array<int>, offsets: array<int>>``: ids of the whole text and the byte where each starts.

    A null or empty text gives empty arrays. Ids are the same as any byte-level
    BPE encoder gives for these ranks, without special tokens.
    """

    @F.arrow_udf("struct<ids: array<int>, offsets: array<int>>")
    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks_file)
        ids, counts, offsets = [], [], []
        for chunk in _chunks([t or "" for t in texts.to_pylist()]):
            if not chunk:
                continue
            found, sizes = vocabulary.encode(chunk)
            spelled = vocabulary.offsets(found)
            first = np.cumsum(sizes) - sizes
            has = sizes > 0
            offsets.append(spelled - np.repeat(spelled[first[has]], sizes[has]))
            ids.append(found)
            counts.append(sizes)
        bounds = np.cumsum(np.concatenate([[0], *counts])).astype(np.int32)
        lists = [pa.ListArray.from_arrays(bounds, np.concatenate([np.empty(0, np.int32), *parts]).astype(np.int32)) for parts in (ids, offsets)]
        return pa.StructArray.from_arrays(lists, ["ids", "offsets"])

    return encode.asNondeterministic()(text)


def decoded(tokens: Column, ranks_file: bytes) -> Column:
    """The bytes that a struct made by :func:`encoded` spells; null for null."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks_file)
        ids, offsets = (rows.field(k) for k in ("ids", "offsets"))
        return pa.array(
            [vocabulary.decode(i.values.to_numpy(), o.values.to_numpy()) if i.is_valid else None for i, o in zip(ids, offsets, strict=True)],
            pa.binary(),
        )

    return decode(tokens)


def round_trip(text: Column, ranks_file: bytes) -> Column:
    """``struct<n_tokens, ids_sha256, decoded_sha256>``: encode the whole text, decode the ids, and digest both.

    Ids are digested as little-endian unsigned 32-bit integers. A null or empty
    text has no ids. Texts pass through in chunks, and long ones in stretches, so a
    task holds the ids of one chunk only.
    """

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def check(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks_file)
        counts = np.zeros(len(texts), np.int64)
        digests = [(hashlib.sha256(), hashlib.sha256()) for _ in texts]
        waiting, owners, size = [], [], 0

        def pass_through() -> None:
            ids, sizes = vocabulary.encode(waiting)
            offsets = vocabulary.offsets(ids)
            spelled, coded = memoryview(vocabulary.decode(ids, offsets)), memoryview(ids.tobytes())
            ends = np.cumsum(sizes)
            starts = np.append(offsets, len(spelled))
            for owner, a, b, first, last in zip(owners, (ends - sizes).tolist(), ends.tolist(), starts[ends - sizes].tolist(), starts[ends].tolist(), strict=True):
                counts[owner] += b - a
                digests[owner][0].update(coded[4 * a : 4 * b])
                digests[owner][1].update(spelled[first:last])

        for i, own in enumerate(texts):
            for stretch in stretches(own.as_py() or "", CHUNK_CHARS):
                waiting.append(stretch)
                owners.append(i)
                size += len(stretch) + 1
                if size > CHUNK_CHARS:
                    pass_through()
                    waiting, owners, size = [], [], 0
        if waiting:
            pass_through()
        names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        return pa.StructArray.from_arrays([pa.array(counts), *(pa.array([d[k].hexdigest() for d in digests], pa.string()) for k in (0, 1))], names)

    return check.asNondeterministic()(text)
