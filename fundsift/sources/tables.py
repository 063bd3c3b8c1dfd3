"""The landed tables, read from a folder of Parquet files named after each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight text columns a deal file carries, in their usual order.
DEAL_TEXT_COLUMNS = ("company_name", "sector", "city", "funding_amount", "round", "investor", "date", "country")

# A landed line: the file it came in, its data line number, then the eight text columns.
DEAL_ROW_COLUMNS = ("batch_id", "line_no") + DEAL_TEXT_COLUMNS


# Landed lines take some ten times the room once read, so a task gets fewer bytes of files than Spark would give it.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": "16m"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def deal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed deal lines: one row per line of a landed deal file, all values as text.

    Where few large row groups keep Spark from splitting the files, the session setting
    ``spark.fundsift.inputPartitions`` deals the lines out to so many tasks.  A session that
    doesn't say how many bytes a task reads gets ``TASK_BYTES``, for all it reads from then on.
    """
    for name, value in TASK_BYTES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    rows = read_table(spark, data_dir, "deal_rows").select(*DEAL_ROW_COLUMNS)
    parts = spark.conf.get("spark.fundsift.inputPartitions", None)
    return rows.repartition(int(parts)) if parts else rows


def landing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed deal file: batch_id, file_name, feed, arrived_at, header."""
    return read_table(spark, data_dir, "landing_batches")


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_directory")


def investors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "investors")


def round_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "round_ranges")
