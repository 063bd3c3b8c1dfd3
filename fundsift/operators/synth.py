"""Synthetic deals and fault injection, to test the deal jobs at any size.

Every random choice is ``functions.hashing.uniform`` of a seed, a purpose and row keys,
so the output is the same for any partitioning or row order, and identical input rows
share their fate.  Fault rates replace fixed counts, so the share of damaged rows stays
put as the data grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundsift.functions.hashing import uniform
from fundsift.operators.numbering import number_rows
from fundsift.session import checkpointed


def _indexed(values: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct non-null values of ``column`` numbered 0..k-1 in value order (a small list)."""
    distinct = values.select(F.col(column).alias(name)).filter(F.col(name).isNotNull()).distinct()
    return distinct.select(name, (F.row_number().over(Window.orderBy(name)) - 1).alias(f"{name}_idx"))


def _pick(u: Column, size: Column) -> Column:
    return F.least(F.floor(u * size), size - 1).cast("int")


def generate_deals(directory: DataFrame, investor_list: DataFrame, ranges: DataFrame, seed: int = 42,
                   first_year: int = 2018, last_year: int = 2024, country: str = "Ardenia") -> DataFrame:
    """One to three deals per directory company with a sector.

    City: one of the directory's distinct cities; round: one of the round ranges, with
    an amount uniform between its bounds (2 decimals); investor: one of the investors;
    date: uniform from 1 January of ``first_year`` to 31 December of ``last_year``.
    The lists are small reference tables, numbered and broadcast after a size check.
    """
    cities = _indexed(directory, "city", "city")
    rounds = ranges.select("round", "min_amount", "max_amount")
    rounds = rounds.select("*", (F.row_number().over(Window.orderBy("round")) - 1).alias("round_idx"))
    backers = _indexed(investor_list, "investor_name", "investor")
    cities, rounds, backers = checkpointed(cities), checkpointed(rounds), checkpointed(backers)
    n_cities, n_rounds, n_investors = (F.lit(max(t.count(), 1)) for t in (cities, rounds, backers))
    companies = directory.filter(F.col("sector").isNotNull()).select("company_id", "company_name", "sector")
    n_deals = (F.floor(uniform(seed, "deal_count", "company_id") * 3) + 1).cast("int")
    deals = companies.select("*", F.explode(F.sequence(F.lit(1), n_deals)).alias("deal_no"))
    start = F.make_date(F.lit(first_year), F.lit(1), F.lit(1))
    span = F.datediff(F.make_date(F.lit(last_year), F.lit(12), F.lit(31)), start) + 1
    deals = deals.select(
        "company_name", "sector", "company_id", "deal_no",
        _pick(uniform(seed, "city", "company_id", "deal_no"), n_cities).alias("city_idx"),
        _pick(uniform(seed, "round", "company_id", "deal_no"), n_rounds).alias("round_idx"),
        _pick(uniform(seed, "investor", "company_id", "deal_no"), n_investors).alias("investor_idx"),
        uniform(seed, "amount", "company_id", "deal_no").alias("u_amount"),
        F.date_add(start, _pick(uniform(seed, "date", "company_id", "deal_no"), span)).alias("date"),
    )
    deals = (
        deals.join(cities, "city_idx")
        .join(rounds, "round_idx")
        .join(backers, "investor_idx")
    )
    amount = F.round(F.col("min_amount") + F.col("u_amount") * (F.col("max_amount") - F.col("min_amount")), 2)
    return deals.select(
        "company_name", "sector", "city", amount.alias("funding_amount"), "round", "investor", "date",
        F.lit(country).alias("country"),
    )


def _plain_decimal(amount: Column) -> Column:
    """Shortest decimal text that reads back as the same double, at least one digit
    after the point and no exponent (1234000.0)."""
    exact = amount.cast("string").cast("decimal(38,16)").cast("string")
    trimmed = F.regexp_replace(exact, r"(\.[0-9]*?)0+$", "$1")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


# The four shapes feeds use for amounts, in the order their share is drawn.
AMOUNT_STYLES = ("plain", "dollar_cents", "dollar_units", "rupee_cents")


def render_amount(amount: Column, style: Column) -> Column:
    """Amount text in one of AMOUNT_STYLES."""
    cents = F.format_number(amount, 2)
    units = F.format_number(F.floor(amount), 0)
    return (
        F.when(style == "plain", _plain_decimal(amount))
        .when(style == "dollar_cents", F.concat(F.lit("$"), cents))
        .when(style == "dollar_units", F.concat(F.lit("$"), units))
        .otherwise(F.concat(F.lit("₹"), cents))
    )


def render_messy_amounts(deals: DataFrame, seed: int = 42) -> DataFrame:
    """Each clean amount with a style drawn from the seed and the row, and its text."""
    u = uniform(seed, "style", *deals.columns)
    style = F.element_at(F.array(*[F.lit(s) for s in AMOUNT_STYLES]), (F.floor(u * 4) + 1).cast("int"))
    styled = deals.select("funding_amount", style.alias("style"))
    return styled.select("funding_amount", "style", render_amount(F.col("funding_amount"), F.col("style")).alias("rendered"))


def _chosen(seed: int, purpose: str, rate: float, keys: tuple[str, ...]) -> Column:
    return uniform(seed, purpose, *keys) < F.lit(rate)


LINE_KEYS = ("batch_id", "line_no")


def inject_blank_amounts(rows: DataFrame, seed: int = 42, rate: float = 0.08, keys: tuple[str, ...] = LINE_KEYS) -> DataFrame:
    """Empty the amount on a seeded share of rows."""
    return rows.withColumn("funding_amount", F.when(_chosen(seed, "blank", rate, keys), F.lit("")).otherwise(F.col("funding_amount")))


def inject_duplicate_rows(rows: DataFrame, seed: int = 42, rate: float = 0.05, keys: tuple[str, ...] = LINE_KEYS) -> DataFrame:
    """Append one exact copy of a seeded share of rows."""
    return rows.unionByName(rows.filter(_chosen(seed, "duplicate", rate, keys)))


def inject_negative_amounts(rows: DataFrame, seed: int = 42, rate: float = 0.03, keys: tuple[str, ...] = LINE_KEYS) -> DataFrame:
    """Replace the amount on a seeded share of rows with plain text of -5000 to -100."""
    value = F.round(-(F.lit(100.0) + uniform(seed, "negative_value", *keys) * F.lit(4900.0)), 2)
    text = value.cast("decimal(10,2)").cast("string")
    return rows.withColumn("funding_amount", F.when(_chosen(seed, "negative", rate, keys), text).otherwise(F.col("funding_amount")))


def inject_zero_amounts(rows: DataFrame, seed: int = 42, rate: float = 0.02, keys: tuple[str, ...] = LINE_KEYS) -> DataFrame:
    """Replace the amount on a seeded share of rows with '0'."""
    return rows.withColumn("funding_amount", F.when(_chosen(seed, "zero", rate, keys), F.lit("0")).otherwise(F.col("funding_amount")))


def shuffle_rows(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Every row once with ``position`` 1..n in a seeded random order that depends only on
    the seed and the row values (identical rows are interchangeable)."""
    cols = rows.columns
    order = [uniform(seed, "shuffle", *cols)] + cols
    return number_rows(rows, order, "position")
