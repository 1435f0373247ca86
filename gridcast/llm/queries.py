"""Jobs over a folder of tables: each applies one operator to its whole table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import bpe, decontaminate, neardup, pages, personal, quality, secrets, tokencount, tokenfile, toxicity
from gridcast.session import new_work_dir
from gridcast.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def bpe_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again; digests of the ids and of the decoded bytes."""
    checked = bpe.round_trip(F.col("text"), bpe.read_ranks(ranks))
    return _table(spark, folder, "documents").select("doc_id", checked.alias("found")).select("doc_id", "found.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    documents = _table(spark, folder, "documents")
    order = quality.cheapest_first(documents)
    return documents.select("doc_id", quality.assessed(F.col("text"), order).alias("found")).select("doc_id", "found.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and which one of each group stays."""
    return neardup.near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    return decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_file_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None, target: str | None = None) -> DataFrame:
    """Write the token ids of all documents as compressed byte planes and read them back from the files."""
    target = target or new_work_dir(spark, "token-ids")
    tokenfile.write_ids(_table(spark, folder, "documents"), tokenfile.read_tokenizer(tokenizer), target)
    read = tokenfile.read_ids(spark, target, as_bytes=True)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = _table(spark, folder, "pages").select("page_id", "url", pages.extracted(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents, dealt by a checksum of the id, is never learned from."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.train(documents.join(labels, "doc_id"))
    out = documents.select("doc_id", held_out.alias("held_out"), toxicity.scored(F.col("text"), model).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = documents.select("doc_id", personal.personal_spans(F.col("text"), personal.train(documents)).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", *(f"n_{kind}" for kind in personal.KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every token in the documents that could be a credential, and whether it is one."""
    model = secrets.train(secrets.starter_findings(spark))
    return secrets.scan(_table(spark, folder, "documents"), model)


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """How many tokens every document takes, and whether that is more than a model's window of ``limit``."""
    count = tokencount.token_count(F.col("text"), tokencount.read_definition(tokenizer))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = _table(spark, folder, "documents").select("doc_id", n_bytes.alias("n_bytes"), count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
