"""Token counts against the tokenizers library, on made-up texts with odd ones among them."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from gridcast.llm import bpe, tokencount


@pytest.fixture(scope="module")
def definition() -> str:
    return tokencount.read_definition()


def expected(definition: str, texts: list[str | None]) -> list[int]:
    from tokenizers import Tokenizer

    return [len(e.ids) for e in Tokenizer.from_str(definition).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def odd_texts() -> list[str | None]:
    rng = random.Random(8)
    mixed = ["".join(rng.choices("aab  'srtle1é漢\n\U0001f600", k=rng.randint(1, 300))) for _ in range(500)]
    unbroken = ["".join(rng.choices("abcdetionrs漢字", k=rng.randint(60, 2000))) for _ in range(60)]
    return [None, "", " ", "aaaa", "a" * 1001, "漢字" * 300, "é\0\0b", "<|endoftext|>", "<|endoftext|>x <|endoftext|> y", "<|endoftext", " " * 500, *mixed, *unbroken]


def test_counts_equal_the_library(spark, definition):
    texts = odd_texts()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = dict(table.select("doc_id", tokencount.token_count(F.col("text"), definition).alias("n")).collect())
    assert [rows[i] for i in range(len(texts))] == expected(definition, texts)
    assert table.limit(0).select(tokencount.token_count(F.col("text"), definition)).count() == 0


def test_a_very_long_text_is_counted_in_stretches(definition):
    rng = random.Random(9)
    text = "".join(rng.choices(["it's", " ", "  ", "\n", " word", "12", " 漢字", "!?"], k=5000))
    parts = list(bpe.stretches(text, 100))
    assert len(parts) > 50 and "".join(parts) == text
    assert sum(tokencount.Counter(definition).count(parts)) == expected(definition, [text])[0]


def test_other_kinds_of_tokenizers_are_refused(definition):
    changed = json.loads(definition)
    changed["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="byte-level"):
        tokencount.Counter(json.dumps(changed))
    changed = json.loads(definition)
    changed["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="builds on"):
        tokencount.Counter(json.dumps(changed))
