"""Personal data in texts: exact patterns, extended by a skip-chain conditional random field.

Patterns find addresses, numbers and cards in their usual notation. The field
labels all other tokens with digits or an ``@``: neighbours in the text share
potentials, and so do tokens with the same digits or letters anywhere in the
document, and numbers that end in the same digits however they are spaced. So a number that is written once with its prefix and later without it
gets the same label in both places. Messages are passed over this loopy graph
until the labels of a document settle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
Span = tuple[str, int, int]
#: How strongly repeated tokens prefer equal labels before any text is seen.
SAME_LABEL = 3.0
#: The same for numbers that end in the same digits: so many of them are hardly equal by chance.
SAME_NUMBER = 6.0
#: A token with so many digits is a number of its own, others may be parts of one.
WHOLE_NUMBER = 10

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\s@\d]{0,64}[\d@][^\s]{0,199}")
_DIGITS = re.compile(r"[0-9]+")
_NUMBER = re.compile(r"[+(]*[0-9][0-9().+/-]*")
#: Numbers are alike if they end in so many equal digits; no more than the second figure are compared.
ALIKE_DIGITS, MOST_DIGITS = 7, 15


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        end = found.end() if found else at + 1
        at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual notation: leftmost matches of each kind that pass that kind's test, by start and kind."""
    found: list[Span] = [("email", a, b) for a, b in _emails(text)]
    if _DIGITS.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class Tokens:
    """Tokens of one text that may be personal data, with features, neighbours and repeats."""

    def __init__(self, text: str):
        self.spans = [m.span() for m in _TOKEN.finditer(text)]
        self.words = [text[a:b].rstrip(".,;:!?\"'*#$%&|") for a, b in self.spans]
        self.spans = [(a, a + len(w)) for (a, _), w in zip(self.spans, self.words, strict=True)]
        self.chain = [(i, i + 1) for i in range(len(self.spans) - 1) if text[self.spans[i][1] : self.spans[i + 1][0]] in (" ", "")]
        last: dict[str, int] = {}
        self.skips = []
        for i, word in enumerate(self.words):
            key = word.lower() if "@" in word else "".join(_DIGITS.findall(word))
            if len(key) >= 4:
                if key in last:
                    self.skips.append((last[key], i))
                last[key] = i
        self.alike = self._alike()
        self.features = [self._features(text, i) for i in range(len(self.words))]

    def _alike(self) -> list[tuple[int, int]]:
        """Links between numbers that end in the same digits, each of one token or of several neighbours, that are not linked yet."""
        joined, linked = {b for _, b in self.chain}, set(self.skips)
        digits = ["".join(_DIGITS.findall(word)) if _NUMBER.fullmatch(word) else "" for word in self.words]
        last: dict[str, tuple[int, str]] = {}
        found = []

        def parts(end: int, common: int) -> list[int]:
            """Tokens of the number that ends with token ``end`` that lie in its last ``common`` digits."""
            first, left = end, common - len(digits[end])
            while left > 0 and len(digits[first - 1]) <= left:
                first -= 1
                left -= len(digits[first])
            return list(range(first, end + 1))

        for i, own in enumerate(digits):
            if not own:
                continue
            whole, first = own, i
            while len(whole) < MOST_DIGITS and first in joined and digits[first - 1] and self.words[first][0] != "+":
                first -= 1
                whole = digits[first] + whole
            whole = whole[-MOST_DIGITS:]
            if len(whole) < ALIKE_DIGITS:
                continue
            key = whole[-ALIKE_DIGITS:]
            if key in last:
                before, other = last[key]
                common = next((n for n, (a, b) in enumerate(zip(reversed(whole), reversed(other), strict=False)) if a != b), min(len(whole), len(other)))
                links = [(before, part) for part in parts(i, common)] + [(part, i) for part in parts(before, common)]
                for a, b in links:
                    if a < b and (a, b) not in linked:
                        linked.add((a, b))
                        found.append((a, b))
            last[key] = i, whole
        return found

    def _features(self, text: str, i: int) -> list[str]:
        word = self.words[i]
        shape = re.sub(r"(.)\1+", r"\1+", re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]", "a", word)))[:24]
        groups = [len(g) for g in _DIGITS.findall(word)][:5]
        before = text[max(0, self.spans[i][0] - 24) : self.spans[i][0]].split()[-1:]
        return ["bias", f"shape {shape}", f"digits {min(20, sum(groups))}", f"groups {groups}", f"before {before[0].lower()[-12:] if before else ''}", f"luhn {len(word) > 13 and word.isdecimal() and word.isascii() and passes_luhn(word)}"]

    def labels(self, spans: list[Span]) -> np.ndarray:
        """The label of each token by the spans that overlap it."""
        out = np.zeros(len(self.spans), int)
        for kind, start, end in spans:
            for i, (a, b) in enumerate(self.spans):
                if a < end and start < b:
                    out[i] = LABELS.index(kind)
        return out


class SkipChain:
    """A pairwise field over token labels, fitted by pseudo-likelihood and read by loopy message passing."""

    def __init__(self, names: dict[str, int]):
        self.names = names
        self.unary = np.zeros((len(names), len(LABELS)))
        self.pairs = np.eye(len(LABELS)) * np.array([[[0.0]], [[SAME_LABEL]], [[SAME_NUMBER]]])
        self.prior = self.pairs.copy()

    def _known(self, tokens: Tokens) -> list[list[int]]:
        return [[self.names[f] for f in own if f in self.names] for own in tokens.features]

    def fit(self, texts: list[str], steps: int = 60, rate: float = 0.5, decay: float = 1e-3) -> None:
        """Raise the probability of each token's label given its features and the labels of its partners."""
        rows, columns, labels, edges, count = [], [], [], [], 0
        for text in texts:
            tokens = Tokens(text)
            for i, own in enumerate(self._known(tokens)):
                rows += [count + i] * len(own)
                columns += own
            labels.append(tokens.labels(pattern_spans(text)))
            edges += [(count + a, count + b, kind) for kind, links in enumerate((tokens.chain, tokens.skips, tokens.alike)) for a, b in links]
            count += len(tokens.words)
        if not count:
            return
        row, column, wanted = np.array(rows), np.array(columns), np.concatenate(labels)
        a, b, kind = np.array(edges, int).reshape(-1, 3).T
        goal = np.eye(len(LABELS))[wanted]
        squares = [np.full_like(self.unary, 1e-6), np.full_like(self.pairs, 1e-6)]
        for _ in range(steps):
            score = np.zeros((count, len(LABELS)))
            np.add.at(score, row, self.unary[column])
            np.add.at(score, a, self.pairs[kind, :, wanted[b]])
            np.add.at(score, b, self.pairs[kind, :, wanted[a]])
            chance = np.exp(score - score.max(1, keepdims=True))
            off = goal - chance / chance.sum(1, keepdims=True)
            slopes = [np.zeros_like(self.unary), np.zeros_like(self.pairs)]
            np.add.at(slopes[0], column, off[row])
            np.add.at(slopes[1], (kind, slice(None), wanted[b]), off[a])
            np.add.at(slopes[1], (kind, slice(None), wanted[a]), off[b])
            slopes[1] = (slopes[1] + slopes[1].transpose(0, 2, 1)) / 2
            for weights, prior, slope, square in zip((self.unary, self.pairs), (0.0, self.prior), slopes, squares, strict=True):
                slope = slope / count - decay * (weights - prior)
                square += slope**2
                weights += rate * slope / np.sqrt(square)

    def marginals(self, tokens: Tokens, fixed: np.ndarray, rounds: int = 12) -> np.ndarray:
        """Label probabilities of every token; tokens with a label in ``fixed`` keep it."""
        own = np.array([self.unary[known].sum(0) for known in self._known(tokens)])
        own[fixed > 0] = np.where(np.eye(len(LABELS), dtype=bool)[fixed[fixed > 0]], 0.0, -30.0)
        edges = [(a, b, kind) for kind, links in enumerate((tokens.chain, tokens.skips, tokens.alike)) for a, b in links]
        belief = own.copy()
        if edges:
            a, b, kind = np.array(edges).T
            source, target = np.r_[a, b], np.r_[b, a]
            potential = self.pairs[np.r_[kind, kind]]
            back = np.r_[np.arange(len(a)) + len(a), np.arange(len(a))]
            messages = np.zeros((len(source), len(LABELS)))
            for _ in range(rounds):
                joint = (belief[source] - messages[back])[:, :, None] + potential
                top = joint.max(1)
                sent = top + np.log(np.exp(joint - top[:, None]).sum(1))
                messages = 0.5 * messages + 0.5 * (sent - sent.max(1, keepdims=True))
                belief = own.copy()
                np.add.at(belief, target, messages)
        chance = np.exp(belief - belief.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)


def train(texts: DataFrame, most_rows: int = 1500, most_chars: int = 20_000) -> SkipChain:
    """Fit a field on up to ``most_rows`` texts with digits or an ``@``, labelled by the patterns; longer texts are not used."""
    usable = texts.select("text").where((F.length("text") <= most_chars) & F.col("text").rlike("[0-9@]"))
    chosen = [r.text for r in usable.limit(most_rows).collect()]
    names: dict[str, int] = {}
    seen: dict[str, int] = {}
    for text in chosen:
        for own in Tokens(text).features:
            for name in own:
                seen[name] = seen.get(name, 0) + 1
                if seen[name] == 3:
                    names[name] = len(names)
    field = SkipChain(names)
    field.fit(chosen)
    return field


def find(text: str, field: SkipChain, sure: float = 0.8) -> tuple[list[Span], list[Span]]:
    """Spans by pattern, and those that the field adds to them with a probability of at least ``sure``."""
    base = pattern_spans(text)
    tokens = Tokens(text) if _DIGITS.search(text) or "@" in text else None
    if tokens is None or not tokens.words:
        return base, []
    fixed = tokens.labels(base)
    if (fixed > 0).all():
        return base, []
    chance = field.marginals(tokens, fixed)
    label = chance.argmax(1)
    added: list[Span] = []
    joined = {b for _, b in tokens.chain}
    for i, (start, end) in enumerate(tokens.spans):
        if fixed[i] or not label[i] or chance[i, label[i]] < sure:
            continue
        kind = LABELS[label[i]]
        whole = sum(map(len, _DIGITS.findall(tokens.words[i]))) >= WHOLE_NUMBER
        if added and not whole and i in joined and added[-1][0] == kind and added[-1][2] == tokens.spans[i - 1][1]:
            added[-1] = (kind, added[-1][1], end)
        else:
            added.append((kind, start, end))
    return base, added


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))


def personal_spans(text: Column, field: SkipChain) -> Column:
    """``struct<n_email, n_ip, n_card, n_phone, base, spans>`` of each whole text.

    The counts and ``base`` cover what the patterns find, ``spans`` also what the
    field adds, as ``kind:start:end`` in code points. Null counts as empty.
    """
    names = [*(f"n_{kind}" for kind in KINDS), "base", "spans"]

    @F.arrow_udf(f"struct<{', '.join(f'{n}: ' + ('long' if n[:2] == 'n_' else 'string') for n in names)}>")
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            base, added = find(text.as_py() or "", field)
            rows.append({f"n_{kind}": sum(s[0] == kind for s in base) for kind in KINDS} | {"base": listed(base), "spans": listed(base + added)})
        return pa.array(rows, pa.struct([(n, pa.int64() if n[:2] == "n_" else pa.string()) for n in names]))

    return search.asNondeterministic()(text)
