"""Toxicity scores from a logistic model that ignores which group a text mentions.

A text is the set of its words and of their beginnings, so inflected insults
count as one. The model is fitted on labelled texts with sparse weights. For
every labelled text that names a group of people, a copy names another one, and
the difference between the two scores is penalised: neutral mentions of a group
that insults often name don't raise a score.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that can stand for one another in a sentence.
IDENTITY_GROUPS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)
BEGINNINGS = (4, 5, 6)
CACHED_WORDS = 300_000

_SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_GROUPS for i, term in enumerate(group)}
_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> tuple[int, ...]:
    """Hashes of a lower-case word and of its beginnings."""
    return tuple(zlib.crc32(part.encode("utf-8", "surrogatepass")) - (1 << 31) for part in (f"{word}.", *(word[:n] for n in BEGINNINGS if len(word) >= n)))


def features(words: set[str]) -> set[int]:
    return {f for word in words for f in word_features(word)}


def swapped(words: set[str]) -> set[str]:
    """The same words with every identity term replaced by another of its group."""
    return {_SWAPS.get(word, word) for word in words}


@dataclass(frozen=True)
class Model:
    bias: float
    weights: dict[int, float]

    def score(self, found: set[int]) -> float:
        total = self.bias + sum(self.weights[f] for f in found)
        return float(1 / (1 + np.exp(-np.clip(total, -40, 40))))


def fit(
    labels: np.ndarray, texts: list[np.ndarray], differences: list[tuple[np.ndarray, np.ndarray]], counterfactual: float = 10.0, sparsity: float = 2e-4, steps: int = 400, kept: int = 4000
) -> Model:
    """Fit sparse logistic weights by accelerated proximal gradient steps.

    ``differences`` lists, for every text that names a group, the features that
    only the text and only its swapped copy have; the mean squared difference of
    the two scores counts ``counterfactual`` times. Features seen in fewer than
    three texts and all but the ``kept`` most telling ones are left out. With a
    single label the score is that label's share.
    """
    count = max(1, len(labels))
    share = (float(labels.sum()) + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if not len(labels) or labels.min() == labels.max():
        return Model(bias, {})
    flat = np.concatenate(texts)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    names, columns, seen = np.unique(flat, return_inverse=True, return_counts=True)
    toxic = np.bincount(columns, labels[rows], len(names))
    expected = seen * labels.mean()
    telling = np.where(seen >= 3, np.abs(toxic - expected) / np.sqrt(expected * (1 - labels.mean()) + 1), 0)
    chosen = np.argsort(-telling, kind="stable")[:kept]
    chosen = chosen[telling[chosen] > 2]
    if not len(chosen):
        return Model(bias, {})
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[columns] >= 0
    rows, columns = rows[used], place[columns[used]]
    known = dict(zip(names[chosen].tolist(), range(len(chosen)), strict=True))
    pairs = [(known[int(f)], i, sign) for i, sides in enumerate(differences) for sign, side in zip((1.0, -1.0), sides, strict=True) for f in side if int(f) in known]
    where, which, signs = (np.array(x) for x in zip(*pairs, strict=True)) if pairs else (np.empty(0, int), np.empty(0, int), np.empty(0))

    # The last weight is the bias: every text has it, and it may always differ from 0.
    size = len(chosen) + 1
    rows, columns = np.r_[rows, np.arange(len(texts))], np.r_[columns, np.full(len(texts), size - 1)]
    free = np.r_[np.ones(size - 1), 0.0]

    def sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = np.bincount(which, signs * values[where], len(differences)) if len(where) else np.zeros(1)
        return np.bincount(rows, values[columns], len(texts)), apart

    def slopes(of_texts: np.ndarray, of_pairs: np.ndarray) -> np.ndarray:
        out = np.bincount(columns, of_texts[rows], size) / count
        return out + (2 * counterfactual * np.bincount(where, signs * of_pairs[which], size) / len(differences) if len(where) else 0)

    steepest = np.ones(size)
    for _ in range(20):
        steepest /= np.linalg.norm(steepest)
        own, apart = sums(steepest)
        steepest = slopes(own / 4, apart)
    rate = 0.9 / np.linalg.norm(steepest)

    weights, pace = np.r_[np.zeros(size - 1), bias], 1.0
    ahead = weights
    for _ in range(steps):
        own, apart = sums(ahead)
        moved = ahead - rate * slopes(1 / (1 + np.exp(-np.clip(own, -40, 40))) - labels, apart)
        stepped = np.sign(moved) * np.maximum(np.abs(moved) - rate * sparsity * free, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = stepped + (pace - 1) / faster * (stepped - weights)
        weights, pace = stepped, faster
    return Model(float(weights[-1]), {int(n): float(w) for n, w in zip(names[chosen], weights[:-1], strict=True) if w})


def train(texts: DataFrame, most_rows: int = 6_000, **settings: float) -> Model:
    """Fit a model on ``text, toxic`` rows with a label of 0 or 1.

    More than ``most_rows`` rows are thinned evenly by a hash of the text, which
    bounds what the fitting process holds.
    """
    labelled = texts.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most_rows / max(1, labelled.count()))
    sampled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    @F.arrow_udf("struct<own: array<int>, only: array<int>, other: array<int>>")
    def prepare(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = set(_WORD.findall((text.as_py() or "").lower()))
            own, other = features(words), features(swapped(words)) if words & _SWAPS.keys() else None
            out.append({"own": list(own), "only": list(own - other) if other else [], "other": list(other - own) if other else []})
        return pa.array(out, pa.struct([(name, pa.list_(pa.int32())) for name in ("own", "only", "other")]))

    rows = sampled.select("toxic", prepare("text").alias("found")).select("toxic", "found.*").toArrow()
    lists = {name: [x.values.to_numpy() for chunk in rows[name].chunks for x in chunk] for name in ("own", "only", "other")}
    differences = [(a, b) for a, b in zip(lists["only"], lists["other"], strict=True) if len(a) or len(b)]
    return fit(rows["toxic"].to_numpy().astype(float), lists["own"], differences, **settings)


def scored(text: Column, model: Model) -> Column:
    """Probability that each whole text is toxic; null and empty texts get the score of a text without words."""
    cache: dict[str, tuple[int, ...]] = {}

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            found: set[int] = set()
            for word in set(_WORD.findall((text.as_py() or "").lower())):
                own = cache.get(word)
                if own is None:
                    if len(cache) > CACHED_WORDS:
                        cache.clear()
                    own = cache[word] = tuple(f for f in word_features(word) if f in model.weights)
                if own:
                    found.update(own)
            out.append(model.score(found))
        return pa.array(out, pa.float64())

    return score.asNondeterministic()(text)
