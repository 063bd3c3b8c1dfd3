"""The operations of this package applied to whole tables of a folder, with production settings.

Every function takes a session and the folder that holds the Parquet tables, and returns a
narrow result; texts stay where they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsift.llm.boosted_rules import COUNTS, with_quality_rules
from fundsift.llm.decontaminate import contamination
from fundsift.llm.divergence import source_divergence
from fundsift.llm.licenses import with_licenses
from fundsift.llm.main_text import with_main_text
from fundsift.llm.packing import packed
from fundsift.llm.quality import with_quality
from fundsift.llm.secrets import listed, with_secrets
from fundsift.llm.simhash import near_duplicates
from fundsift.llm.token_counts import special_tokens, with_token_counts
from fundsift.llm.toxicity import with_toxicity
from fundsift.llm.training_batches import training_batches
from fundsift.sources.tables import read_table


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_ranks() -> tuple[str, tuple[str, ...]]:
    """The same vocabulary as a rank file, which gives the same counts in less time, and its special tokens."""
    path = default_tokenizer()
    return path.removesuffix(".json") + ".tiktoken", special_tokens(path)


def with_fast_token_counts(docs: DataFrame) -> DataFrame:
    """``with_token_counts`` for the default vocabulary, read as ranks."""
    path, special = default_ranks()
    return with_token_counts(docs, path, special=special)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without the page around it."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    docs = with_licenses(read_table(spark, data_dir, "documents"))
    names = F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",")
    return docs.select("doc_id", F.size("licenses").alias("n_notices"), names.alias("license_names"), "licenses")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is copied from test items, and which."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        digest.alias("items_sha256"), "contaminated",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned without labels."""
    return with_quality(read_table(spark, data_dir, "documents")).select("doc_id", "quality", "accepted")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and where they stand."""
    found = with_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["kind"] != "key")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).alias("n_live"),
    )


def token_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length bucket, batch and place of every document, by its number of tokens."""
    docs = with_fast_token_counts(read_table(spark, data_dir, "documents"))
    return packed(docs.select("doc_id", "n_tokens"))


def batch_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The texts of all documents as a training loader takes them: in batches of a few thousand tokens."""
    path, special = default_ranks()
    return training_batches(read_table(spark, data_dir, "documents"), path, special=special)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of bytes and tokens of every document."""
    docs = with_token_counts(read_table(spark, data_dir, "documents"), default_tokenizer())
    return docs.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; one label in five is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    docs = with_toxicity(read_table(spark, data_dir, "documents"), labels)
    return docs.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language depart from one another, and the terms that set each apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether they keep it."""
    docs = with_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", *[f"rules.{c}" for c in (*COUNTS, "base_failed", "kept")])
