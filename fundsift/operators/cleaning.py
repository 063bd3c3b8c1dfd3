"""Cleaning landed deal lines into the deals table.

The steps run in a fixed order, because the order changes the result: normalise every
value, de-duplicate whole rows, then drop rows without an amount, then rows whose amount
is not positive.  De-duplicating after normalising lets ``$1,000`` and ``₹1000`` lines
that agree otherwise collapse into one deal; each counter sees only the survivors of the
step before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundsift.functions.dates import read_deal_date
from fundsift.functions.money import amount_digits, bound_amount, read_amount
from fundsift.functions.text import blank_to_null, is_null_token, normalise_text, strip_whitespace, title_case
from fundsift.sources.tables import DEAL_TEXT_COLUMNS

# The stored deals table: the eight deal columns, typed, plus the deal year.
CLEAN_COLUMNS = ("company_name", "sector", "city", "funding_amount", "round", "investor", "date", "country", "year")

# Name-like columns that are title-cased; investor keeps its case.
TITLE_CASED_COLUMNS = ("company_name", "sector", "city", "round", "country")

CLEAN_SCHEMA = (
    "company_name string, sector string, city string, funding_amount double, round string, "
    "investor string, date date, country string, year int"
)


def normalise_deals(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, normalised deal rows (no rows removed), with ``keep`` columns passed through.

    Text values: null tokens become null, the rest is trimmed, and an empty result is
    null.  Then name-like columns are title-cased, the amount is read as a number and the
    date as a DATE with its year.  Each step is a separate projection so that every
    expensive expression (trimming, regular expressions, casts) runs once per row;
    Catalyst keeps such projections apart rather than repeating the work.  A deal column
    that ``raw`` lacks is null on every row.
    """
    keep = tuple(keep)
    text = DEAL_TEXT_COLUMNS
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in text if c not in raw.columns})
    step = raw.select(*keep, *text, *[strip_whitespace(c).alias(f"_s_{c}") for c in text])
    step = step.select(
        *keep,
        *[F.when(~is_null_token(c) & (F.col(f"_s_{c}") != F.lit("")), F.col(f"_s_{c}")).alias(f"_v_{c}") for c in text],
    )
    typed = []
    for c in text:
        v = F.col(f"_v_{c}")
        if c == "funding_amount":
            typed.append(amount_digits(v).alias("_digits"))
        elif c == "date":
            typed.append(read_deal_date(v).alias(c))
        elif c in TITLE_CASED_COLUMNS:
            typed.append(title_case(v).alias(c))
        else:
            typed.append(v.alias(c))
    step = step.select(*keep, *typed)
    others = [c for c in CLEAN_COLUMNS if c not in ("funding_amount", "year")]
    step = step.select(*keep, *others, read_amount("_digits").alias("_read"))
    step = step.select(*keep, *others, bound_amount("_read").alias("funding_amount"), F.year("date").alias("year"))
    step = step.select(*keep, *CLEAN_COLUMNS)
    # Count the lines entering the cleaning.  The metrics node also stops Catalyst from
    # pushing later filters on computed columns (such as ``funding_amount > 0``) back
    # through the projections, which would repeat the parsing inside the filter.
    return step.observe(f"normalised_lines_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("lines"))


def strip_all_text(raw: DataFrame) -> DataFrame:
    """Every text column trimmed of leading and trailing white space; nothing else changes."""
    return raw.select(*[strip_whitespace(c).alias(c) if c in DEAL_TEXT_COLUMNS else F.col(c) for c in raw.columns])


def null_blank_text(raw: DataFrame) -> DataFrame:
    """Null tokens, empty and blank text values become null; other values are kept exactly."""
    return raw.select(*[blank_to_null(c).alias(c) if c in DEAL_TEXT_COLUMNS else F.col(c) for c in raw.columns])


def drop_duplicate_rows(normalised: DataFrame) -> DataFrame:
    """One copy of each set of rows equal in every column, nulls equal.

    Spark plans this as a partial aggregate before the shuffle, so lines repeated within
    a partition collapse before they cross the network.
    """
    return normalised.dropDuplicates()


def drop_null_amounts(df: DataFrame, amount: str = "funding_amount") -> DataFrame:
    return df.filter(F.col(amount).isNotNull())


def keep_positive_amounts(df: DataFrame, amount: str = "funding_amount") -> DataFrame:
    return df.filter(F.col(amount) > 0)


def clean_extra(raw: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    """``raw`` with the text columns among ``extra`` trimmed, and null where blank or a null token."""
    return raw.withColumns({c: normalise_text(c) for c in extra if raw.schema[c].dataType == StringType()})


def clean_deals(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Landed lines -> the deals table: normalised, de-duplicated, positive amounts only.

    The amount filters act on grouping columns, so Catalyst moves them below the
    de-duplication and fewer rows are shuffled; the result is the same.  ``extra`` columns
    are kept, text trimmed and made null like other text, and rows that differ in them are
    different deals.
    """
    normalised = normalise_deals(clean_extra(raw, extra), keep=extra)
    return keep_positive_amounts(drop_null_amounts(drop_duplicate_rows(normalised)))


# ---------------------------------------------------------------------------
# Counting what the cleaning removes
# ---------------------------------------------------------------------------

FUNNEL_COLUMNS = ("rows_in", "duplicates_removed", "null_amounts_removed", "non_positive_removed", "rows_out")


def distinct_with_copies(normalised: DataFrame) -> DataFrame:
    """Distinct normalised rows with ``_copies``, the number of lines that produced each."""
    return normalised.groupBy(*normalised.columns).agg(F.count(F.lit(1)).alias("_copies"))


def funnel_metrics(amount: str = "funding_amount", copies: str = "_copies") -> list[Column]:
    """Aggregates over distinct rows with copies giving the cleaning funnel's counts."""
    a = F.col(amount)
    return [
        F.coalesce(F.sum(copies), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.col(copies) - 1), F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.count_if(a.isNull()).cast("bigint").alias("null_amounts_removed"),
        F.count_if(a <= 0).cast("bigint").alias("non_positive_removed"),
        F.count_if(a > 0).cast("bigint").alias("rows_out"),
    ]


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """One row: lines in and lines removed by each cleaning step, and rows out.

    This is the lazy form; ``plans.etl`` takes the same counts with ``observe`` in the
    pass that writes the stored table.
    """
    return distinct_with_copies(normalise_deals(raw)).agg(*funnel_metrics())
