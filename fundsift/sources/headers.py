"""Landed file headers: the column names a deal file declares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsift.functions.text import strip_whitespace

# Columns the deal job cannot run without, in reporting order.
REQUIRED_COLUMNS = ("company_name", "sector", "funding_amount", "date", "round")
# Every column the deal job knows.
KNOWN_COLUMNS = REQUIRED_COLUMNS + ("city", "investor", "country")


def header_names(header: Column | str) -> Column:
    """The comma-separated names of a header line: one leading byte-order mark removed,
    each name trimmed of white space, case kept."""
    h = F.col(header) if isinstance(header, str) else header
    no_bom = F.regexp_replace(h, "^\ufeff", "")
    return F.transform(F.split(no_bom, ",", -1), lambda n: strip_whitespace(n))


def header_check(batches: DataFrame) -> DataFrame:
    """Per landed file: name count, schema_ok, missing required names (in required
    order) and names the job does not know (in header order)."""
    names = batches.select("batch_id", header_names("header").alias("names"))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    known = F.array(*[F.lit(c) for c in KNOWN_COLUMNS])
    missing = F.filter(required, lambda r: ~F.array_contains(F.col("names"), r))
    extra = F.filter(F.col("names"), lambda n: ~F.array_contains(known, n))
    return names.select(
        "batch_id",
        F.size("names").cast("int").alias("column_count"),
        (F.size(missing) == 0).alias("schema_ok"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
    )


def ingest_summary(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Per landed file: lines received (repeats included) and the declared column names."""
    counts = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_n"))
    names = batches.select("batch_id", header_names("header").alias("column_names"))
    out = names.join(counts, "batch_id", "left")
    return out.select(
        "batch_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.size("column_names").cast("int").alias("column_count"),
        "column_names",
    )
