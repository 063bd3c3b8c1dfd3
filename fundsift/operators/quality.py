"""The data-quality audit of a deals table.

All scalar metrics come from one aggregate over the table, so the audit reads it once;
the duplicate count, the exact median and the frequency maps add passes of their own.
The score subtracts a count of issues, not a rate: one bad date costs three points
(``date_nulls``, the missing ``date`` and the missing ``year``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.functions.money import money, money_avg, money_round
from fundsift.operators.insights import frequency_table
from fundsift.operators.quantiles import exact_median
from fundsift.session import checkpointed

AMOUNT = "funding_amount"

# Columns that must exist for the schema check to pass.
REQUIRED_COLUMNS = ("company_name", "sector", "funding_amount", "date", "round")


def schema_ok(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> bool:
    """True when every required column exists; needs no scan and never raises."""
    return set(required).issubset(df.columns)


def missing_values(df: DataFrame) -> DataFrame:
    """Null count of every column, in long form: (column_name, nulls)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])
    return counts.unpivot([], list(df.columns), "column_name", "nulls")


def amount_validity_counts(df: DataFrame, amount: str = AMOUNT) -> DataFrame:
    """Missing, invalid (at most 0), negative and zero amounts, in one row."""
    a = F.col(amount)
    return df.agg(
        F.count_if(a.isNull()).cast("bigint").alias("null_amounts"),
        F.count_if(a <= 0).cast("bigint").alias("invalid_amounts"),
        F.count_if(a < 0).cast("bigint").alias("negative_amounts"),
        F.count_if(a == 0).cast("bigint").alias("zero_amounts"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row, ``duplicates``: rows beyond the first of each set of equal rows, nulls equal.

    Equal rows have equal hashes, so only rows that share theirs with others are compared in full.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    shared = checkpointed(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash"))
    grouped = hashed.join(shared, "_hash", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def amount_stats(df: DataFrame, amount: str = AMOUNT) -> DataFrame:
    """Minimum, maximum, exact mean and exact median of the amounts, to cents; nulls
    when there are no amounts."""
    scalars = df.agg(
        money_round(F.min(money(amount))).alias("min_amount"),
        money_round(F.max(money(amount))).alias("max_amount"),
        money_avg(amount).alias("mean_amount"),
    )
    median = exact_median(df, amount).select("median_amount")
    return _one_row_join(scalars, median)


def _one_row_join(*frames: DataFrame) -> DataFrame:
    """Put one-row frames side by side (each is broadcast on a constant key)."""
    out = frames[0].withColumn("_row", F.lit(0))
    for other in frames[1:]:
        out = out.join(F.broadcast(other.withColumn("_row", F.lit(0))), "_row")
    return out.drop("_row")


def _count_map(freq: DataFrame, key: str, name: str) -> DataFrame:
    entries = F.collect_list(F.struct(F.col(key), F.col("records")))
    return freq.agg(F.map_from_entries(entries).alias(name))


def quality_report(df: DataFrame) -> DataFrame:
    """One audit record of a deals table.

    Columns: run_timestamp, total_records, missing_values (map), duplicates,
    invalid_funding, negative_funding, zero_funding, date_nulls, schema_ok,
    funding_stats (min, max, mean, median), records_per_sector and records_per_round
    (maps, nulls left out), issues, quality_score and status.
    """
    a = F.col(AMOUNT)
    cols = list(df.columns)
    scalars = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.create_map(*[x for c in cols for x in (F.lit(c), F.count_if(F.col(c).isNull()).cast("bigint"))]).alias("missing_values"),
        F.count_if(a <= 0).cast("bigint").alias("invalid_funding"),
        F.count_if(a < 0).cast("bigint").alias("negative_funding"),
        F.count_if(a == 0).cast("bigint").alias("zero_funding"),
        F.count_if(F.col("date").isNull()).cast("bigint").alias("date_nulls"),
        money_round(F.min(money(AMOUNT))).alias("_min"),
        money_round(F.max(money(AMOUNT))).alias("_max"),
        money_avg(AMOUNT).alias("_mean"),
    )
    median = exact_median(df, AMOUNT).select(F.col("median_amount").alias("_median"))
    sectors = _count_map(frequency_table(df, "sector"), "sector", "records_per_sector")
    rounds = _count_map(frequency_table(df, "round"), "round", "records_per_round")
    joined = _one_row_join(scalars, duplicate_rows(df), median, sectors, rounds)
    missing_total = F.aggregate(F.map_values("missing_values"), F.lit(0).cast("bigint"), lambda acc, v: acc + v)
    issues = F.col("duplicates") + F.col("invalid_funding") + F.col("date_nulls") + missing_total
    return joined.select(
        F.current_timestamp().alias("run_timestamp"),
        "total_records",
        "missing_values",
        "duplicates",
        "invalid_funding",
        "negative_funding",
        "zero_funding",
        "date_nulls",
        F.lit(schema_ok(df)).alias("schema_ok"),
        F.struct(F.col("_min").alias("min"), F.col("_max").alias("max"), F.col("_mean").alias("mean"),
                 F.col("_median").alias("median")).alias("funding_stats"),
        "records_per_sector",
        "records_per_round",
        issues.cast("bigint").alias("issues"),
    ).select(
        "*",
        F.greatest(F.lit(0).cast("bigint"), F.lit(100) - F.col("issues")).cast("bigint").alias("quality_score"),
        F.when(F.col("issues") == 0, F.lit("PASS")).otherwise(F.lit("WARN")).alias("status"),
    )


def save_report_json(report: DataFrame, path: str) -> DataFrame:
    """Write the one-row report as a single JSON document, keeping null fields, and return what was saved."""
    report.coalesce(1).write.option("ignoreNullFields", "false").json(path)
    return report.sparkSession.read.schema(report.schema).json(path)
