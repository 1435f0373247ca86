"""Quality rules applied as a short-circuit cascade.

Each rule looks at one text and either rejects it or passes it on. What a rule
costs and how often it rejects is measured on a sample, and the rules run in
order of rejections per second, so most poor texts leave after cheap tests. The
order changes the time taken, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import SPACED_WORDS, span_hashes, window_hashes, word_spans

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


class Text:
    """One text and its measures, each computed when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.data = (text or "").encode("utf-8", "surrogatepass")
        self.bytes = np.frombuffer(self.data, np.uint8)

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        return word_spans(self.bytes)

    @cached_property
    def n_words(self) -> int:
        return len(self.spans[0])

    @cached_property
    def word_chars(self) -> int:
        return int((SPACED_WORDS[self.bytes] & ((self.bytes & 0xC0) != 0x80)).sum())

    @cached_property
    def n_symbols(self) -> int:
        return int(_IS_SYMBOL[self.bytes].sum())

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that have a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.bytes, *self.spans)

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of eight words that occurs at least twice in the text."""
        windows = window_hashes(self.hashes, WINDOW_WORDS)
        if len(windows) < 2:
            return 0
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        if not same.any():
            return 0
        repeated = np.zeros(len(windows), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        covered = np.zeros(self.n_words + 1, np.int32)
        np.add.at(covered, np.flatnonzero(repeated), 1)
        np.add.at(covered, np.flatnonzero(repeated) + WINDOW_WORDS, -1)
        return int((np.cumsum(covered) > 0).sum())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


def _mostly_capitals(text: Text) -> bool:
    upper = int(((text.bytes >= 65) & (text.bytes <= 90)).sum())
    lower = int(((text.bytes >= 97) & (text.bytes <= 122)).sum())
    return upper + lower >= 40 and upper > lower


def _shouts(text: Text) -> bool:
    return 10 * text.data.count(b"!!") > 3 * text.n_words


def _unfinished_lines(text: Text) -> bool:
    """Lists, menus and tables: hardly a sentence in a text of some length."""
    return text.n_words >= 60 and 100 * len(re.findall(rb"[.!?]", text.data)) < text.n_words // 2


#: A text that one of these rejects fails whatever the others say.
BASE_RULES = (
    Rule("few words", lambda t: t.n_words < 20),
    Rule("repeats itself", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
)
RULES = (
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("stutters", lambda t: 3 * int((t.hashes[1:] == t.hashes[:-1]).sum()) > t.n_words),
    Rule("capitals", _mostly_capitals),
    Rule("exclamations", _shouts),
    Rule("no sentences", _unfinished_lines),
)


def cheapest_first(texts: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + RULES, sample_rows: int = 300) -> tuple[Rule, ...]:
    """Order rules by rejections per second, measured on up to ``sample_rows`` rows of the column ``text``."""
    sample = [row.text for row in texts.select("text").limit(sample_rows).collect()]  # reads no more than it needs
    gain = []
    for rule in rules:
        fresh = [Text(text) for text in sample]  # anew, so that each rule pays for the measures it needs
        began = time.perf_counter()
        rejected = sum(map(rule.rejects, fresh))
        gain.append(rejected / max(time.perf_counter() - began, 1e-9))
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain[i], i)))


def passes(text: Column, order: tuple[Rule, ...] = BASE_RULES + RULES) -> Column:
    """Whether no rule rejects a whole text; the first that does ends the work on it. Same verdict as ``kept`` of :func:`assessed`."""
    order += tuple(rule for rule in BASE_RULES if rule not in order)

    @F.arrow_udf("boolean")
    def judge(texts: pa.Array) -> pa.Array:
        verdicts = []
        for value in texts:
            t = Text(value.as_py())
            verdicts.append(not any(rule.rejects(t) for rule in order))
        return pa.array(verdicts, pa.bool_())

    return judge(text)


def assessed(text: Column, order: tuple[Rule, ...] = BASE_RULES + RULES) -> Column:
    """All measures and the verdict of each whole text as a struct (see ``MEASURES``).

    Words are runs of anything but ASCII white space. A null or empty text has
    no words and fails; ``kept`` is false as soon as one rule rejects.
    """
    columns = [part.split()[0] for part in MEASURES.split(", ")]

    @F.arrow_udf(f"struct<{', '.join(part.replace(' ', ': ') for part in MEASURES.split(', '))}>")
    def assess(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            t = Text(value.as_py())
            kept = not any(rule.rejects(t) for rule in order)
            failed = any(rule.rejects(t) for rule in BASE_RULES)
            rows.append((t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed, kept and not failed))
        values = zip(*rows, strict=True) if rows else [[]] * len(columns)
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
        return pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], columns)

    return assess.asNondeterministic()(text)
