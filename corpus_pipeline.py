"""From raw documents to training batches: filter, de-duplicate, decontaminate, clean and pack.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step
before it kept and the folder of the other tables.  ``run`` writes every step's result to the
shared scratch folder and reads it back, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsift.llm.decontaminate import contamination
from fundsift.llm.jobs import with_fast_token_counts
from fundsift.llm.packing import packed
from fundsift.llm.quality import with_quality
from fundsift.llm.secrets import with_secrets, without_live_secrets
from fundsift.llm.simhash import near_duplicates
from fundsift.session import work_dir
from fundsift.sources.tables import read_table


def with_rows(docs: DataFrame) -> DataFrame:
    """What the stages look at, and the whole document in ``_row``, where no result column can replace any of it.

    Documents without a ``source`` column have no owner each.
    """
    source = F.col("source") if "source" in docs.columns else F.lit(None).cast("string")
    return docs.select(F.struct("*").alias("_row"), "doc_id", "text", source.alias("source"))


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null texts are judged as empty ones.  Rows without an id and repeated rows are judged like others.
    """
    return with_quality(with_rows(docs)).filter("accepted").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of rows that repeat an id one stays; documents without an id all stay.
    """
    groups = near_duplicates(docs)
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.filter(F.col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items.

    Null and empty texts repeat none and stay, as do rows without an id; repeated rows share their fate.
    """
    found = contamination(with_rows(docs), read_table(spark, sf_dir, "benchmark"))
    return found.filter(~F.col("contaminated")).select("_row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking credentials replaced in their texts and ``n_chars`` counted anew where they are.

    Null texts stay null.  Rows without an id and repeated rows are kept.
    """
    text = without_live_secrets("text")
    row = F.col("_row").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(text.eqNullSafe(F.col("text")), F.col("_row.n_chars")).otherwise(length))
    return with_secrets(with_rows(docs)).select(row.alias("_row")).select("_row.*")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bucket, batch and place of every document, by its number of tokens.

    Null and empty texts have no tokens and are packed too, as are rows without an id and repeated rows.
    """
    return packed(with_fast_token_counts(docs).select("doc_id", "n_tokens"))


STAGES = [
    ("quality", quality_filter),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed batches."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
