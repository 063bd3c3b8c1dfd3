"""Headed CSV files: writing deals out and reading landed files back as text.

Values are quoted when they need it (commas, quotes, line breaks) with quotes doubled
inside, and surrounding white space is kept, so text survives a round trip.  Reading
binds columns by header name and keeps every column as text; values that are empty or
exactly a null token read as null.  Files whose values may hold line breaks must be
read with ``multi_line`` (such files cannot be split across tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsift.functions.text import is_null_token
from fundsift.operators.cleaning import CLEAN_COLUMNS, CLEAN_SCHEMA

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, partition_by: str | None = None, date_format: str = "yyyy-MM-dd") -> None:
    """Write ``df`` as headed UTF-8 CSV under ``path`` (replacing it).

    With ``partition_by``, rows are grouped into one file per value of that column; the
    column is written both as a folder name and inside the file, so every file carries
    the full header.
    """
    writer_df = df
    if partition_by:
        writer_df = df.withColumn("_file", F.col(partition_by)).repartition("_file")
    writer = writer_df.write.mode("overwrite").options(**_WRITE_OPTIONS).option("dateFormat", date_format)
    if partition_by:
        writer = writer.partitionBy("_file")
    writer.csv(path)


def read_csv_text(
    spark: SparkSession, path: str, multi_line: bool = False, null_tokens: bool = True, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read headed CSV files as all-text columns named by the header.

    A path that does not exist raises.  Empty fields read as null; with ``null_tokens``
    so do values exactly equal to a null token.  A line with too few fields has null in the
    last columns, and one with too many loses the surplus; ``mode`` DROPMALFORMED leaves such
    lines out and FAILFAST raises.  With ``multi_line``, values may hold line breaks, and each
    file is read by one task.
    """
    df = (
        spark.read.option("header", "true").option("escape", '"').option("multiLine", str(multi_line).lower())
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8").option("inferSchema", "false").option("mode", mode)
        .csv(path)
    )
    df = df.drop("_file") if "_file" in df.columns else df
    if not null_tokens:
        return df
    return df.select(*[F.when(~is_null_token(c), F.col(c)).alias(c) for c in df.columns])


def export_deals_csv(deals: DataFrame, path: str) -> None:
    """Write clean deals as headed CSV: dates as yyyy-MM-dd, amounts as round-trip text."""
    write_csv(deals.select(*CLEAN_COLUMNS), path)


def read_deals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read deals written by ``export_deals_csv`` back with the deals types."""
    text = read_csv_text(spark, path, multi_line=True, null_tokens=False)
    typed = []
    for field in spark.createDataFrame([], CLEAN_SCHEMA).schema.fields:
        kind = field.dataType.simpleString()
        typed.append(F.col(field.name).cast(kind).alias(field.name))
    return text.select(*typed)
