"""From raw documents to token ids, in five stages.

Each stage gets what the one before it kept. All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import bpe, decontaminate, neardup, quality, secrets
from gridcast.llm.frames import free_name
from gridcast.session import new_work_dir
from gridcast.sources.store import stage
from gridcast.sources.tables import table_path


#: Runs of so many words are compared to find near duplicates.
SHINGLE_WORDS = 5
#: Fewer words than this are no sign that a text was copied from a benchmark.
LEAST_ITEM_WORDS = 8


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects; null and empty texts are among them."""
    return docs.where(quality.passes(F.col("text"), quality.cheapest_first(docs)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    copies = neardup.near_duplicates(docs, SHINGLE_WORDS).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a whole item of at least ``LEAST_ITEM_WORDS``.

    Shorter items, such as "yes" or "the answer", occur in many texts that have nothing to do with the benchmark.
    """
    items = decontaminate.with_words(spark.read.parquet(table_path(sf_dir, "benchmark")), LEAST_ITEM_WORDS)
    hits = free_name(docs, "hits")
    return decontaminate.benchmark_hits(docs, items, hits).where(F.size(F.col(hits)["ranges"]) == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    masked = secrets.masked(docs, secrets.train(secrets.starter_findings(spark)))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document: ``doc_id, n_tokens, ids``."""
    tokens = docs.select("doc_id", bpe.encoded(F.col("text"), bpe.read_ranks()).alias("tokens"))
    return tokens.select("doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"), F.col("tokens.ids").alias("ids"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written before the next stage reads it."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, apply) in enumerate(STAGES):
        docs = stage(apply(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
