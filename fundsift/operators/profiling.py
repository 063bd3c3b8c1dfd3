"""Profiles of landed text: shapes, unreadable values, spellings and repeats.

Profiles unpivot the text columns and count per (column, value) first, so every later
step works on distinct values and a hot value never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsift.functions.dates import read_deal_date
from fundsift.functions.money import parse_money
from fundsift.functions.text import (
    blank_to_null, fold_case_and_spaces, is_blank, is_null_token, normalise_text, strip_whitespace, title_case,
)
from fundsift.operators.cleaning import CLEAN_COLUMNS
from fundsift.sources.tables import DEAL_TEXT_COLUMNS


def raw_column_profile(rows: DataFrame) -> DataFrame:
    """Per raw text column: lines, nulls, blanks, null tokens, padded values, distinct
    values and the longest value in characters.  Without lines all counts are 0."""
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DEAL_TEXT_COLUMNS
    ])).alias("cell")).select("cell.column_name", "cell.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    stripped = strip_whitespace(v)
    flagged = per_value.select(
        "column_name", "value", "n",
        (stripped == "").alias("blank"), is_null_token(v).alias("token"),
        ((stripped != v) & (stripped != "") & ~is_null_token(v)).alias("padded"),
    )
    n = F.col("n")
    prof = flagged.groupBy("column_name").agg(
        F.sum(n).alias("lines"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("blank"), n).otherwise(0)).alias("blanks"),
        F.sum(F.when(F.col("token"), n).otherwise(0)).alias("tokens"),
        F.sum(F.when(F.col("padded"), n).otherwise(0)).alias("padded"),
        F.count(v).alias("distinct_values"),
        F.max(F.char_length(v)).alias("max_length"),
    )
    names = rows.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in DEAL_TEXT_COLUMNS])).alias("column_name"))
    count = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return names.join(prof, "column_name", "left").select(
        "column_name", *[count(c, "bigint") for c in ("lines", "nulls", "blanks", "tokens", "padded", "distinct_values")],
        count("max_length", "int"),
    )


def amount_format_profile(rows: DataFrame) -> DataFrame:
    """Landed amounts by currency symbol and by how they read: positive, zero, negative,
    unreadable or missing."""
    per_text = rows.groupBy("funding_amount").agg(F.count(F.lit(1)).alias("n"))
    raw = F.col("funding_amount")
    amount = parse_money(raw)
    symbol = F.when(raw.contains("₹"), F.lit("₹")).when(raw.contains("$"), F.lit("$")).otherwise(F.lit("none"))
    outcome = (
        F.when(blank_to_null(raw).isNull(), F.lit("missing"))
        .when(amount.isNull(), F.lit("unreadable"))
        .when(amount > 0, F.lit("positive"))
        .when(amount == 0, F.lit("zero"))
        .otherwise(F.lit("negative"))
    )
    shaped = per_text.select(F.coalesce(symbol, F.lit("none")).alias("symbol"), outcome.alias("outcome"), "n")
    return shaped.groupBy("symbol", "outcome").agg(F.sum("n").cast("bigint").alias("lines"))


def unparseable_values(rows: DataFrame) -> DataFrame:
    """Distinct trimmed amount and date texts the cleaning cannot read, with counts."""
    long = rows.select(F.explode(F.array(
        F.struct(F.lit("funding_amount").alias("column_name"), F.col("funding_amount").alias("raw")),
        F.struct(F.lit("date").alias("column_name"), F.col("date").alias("raw")),
    )).alias("cell")).select("cell.column_name", "cell.raw")
    per_raw = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n"))
    text = normalise_text("raw")
    unreadable = F.when(F.col("column_name") == "funding_amount", parse_money("raw").isNull()).otherwise(read_deal_date(text).isNull())
    bad = per_raw.filter(text.isNotNull() & unreadable).select("column_name", text.alias("value"), "n")
    return bad.groupBy("column_name", "value").agg(F.sum("n").cast("bigint").alias("lines"))


def company_name_variants(rows: DataFrame) -> DataFrame:
    """Raw spellings of every company name that arrives in more than one form."""
    per_raw = rows.groupBy(F.col("company_name").alias("raw_spelling")).agg(F.count(F.lit(1)).alias("lines"))
    clean = per_raw.select(title_case(normalise_text("raw_spelling")).alias("company_name"), "raw_spelling", "lines")
    clean = clean.filter(F.col("company_name").isNotNull())
    forms = Window.partitionBy("company_name")
    return (
        clean.withColumn("_forms", F.count(F.lit(1)).over(forms))
        .filter(F.col("_forms") >= 2)
        .select("company_name", "raw_spelling", F.col("lines").cast("bigint"))
    )


def investor_name_variants(deals: DataFrame) -> DataFrame:
    """Investor spellings that differ only in case or inner spacing, grouped by folded form."""
    per_spelling = deals.filter(F.col("investor").isNotNull()).groupBy("investor").agg(F.count(F.lit(1)).alias("deals"))
    folded = per_spelling.select(fold_case_and_spaces("investor").alias("folded"), "investor", "deals")
    forms = Window.partitionBy("folded")
    return (
        folded.withColumn("_forms", F.count(F.lit(1)).over(forms))
        .filter(F.col("_forms") >= 2)
        .select("folded", "investor", F.col("deals").cast("bigint"))
    )


def near_duplicate_deals(deals: DataFrame) -> DataFrame:
    """Deals that look reported twice: same company, round, date and investor, several rows."""
    keyed = deals.filter(F.col("company_name").isNotNull() & F.col("date").isNotNull())
    groups = keyed.groupBy("company_name", "round", "date", "investor").agg(
        F.count(F.lit(1)).alias("rows"), F.min("funding_amount").alias("min_amount"), F.max("funding_amount").alias("max_amount"),
    )
    return groups.filter(F.col("rows") >= 2).select("company_name", "round", "date", "investor",
                                                    F.col("rows").cast("bigint"), "min_amount", "max_amount")


def exact_and_normalised_repeats(rows: DataFrame) -> DataFrame:
    """Surplus copies among landed lines: exact repeats of all columns, and lines whose
    normalised deal repeats an earlier one."""
    from fundsift.operators.cleaning import normalise_deals

    exact = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    normalised = normalise_deals(exact, keep=("_copies",))
    per_deal = normalised.groupBy(*CLEAN_COLUMNS).agg(F.sum("_copies").alias("_lines"), F.count(F.lit(1)).alias("_exact"))
    return per_deal.agg(
        F.coalesce(F.sum(F.col("_lines") - F.col("_exact")), F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.coalesce(F.sum(F.col("_lines") - 1), F.lit(0)).cast("bigint").alias("normalised_duplicates"),
    )


__all__ = [
    "raw_column_profile", "amount_format_profile", "unparseable_values", "company_name_variants",
    "investor_name_variants", "near_duplicate_deals", "exact_and_normalised_repeats", "is_blank",
]
