"""Checks of clean deals against the reference lists: company directory and round ranges.

Deals are first aggregated per company (or per company and sector), so only one row
per distinct key meets the directory in the join, however many deals a company has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.functions.money import money_sum
from fundsift.functions.text import normalise_text, title_case


def directory_names(directory: DataFrame) -> DataFrame:
    """Directory companies with names cleaned like deal names, and registered sectors."""
    return directory.select(
        title_case(normalise_text("company_name")).alias("company_name"),
        title_case(normalise_text("sector")).alias("registered_sector"),
    )


def unlisted_companies(deals: DataFrame, directory: DataFrame) -> DataFrame:
    """Companies in the clean deals unknown to the directory, with deals and total funding."""
    per_company = deals.filter(F.col("company_name").isNotNull()).groupBy("company_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("deals"), money_sum("funding_amount").alias("total_funding")
    )
    known = directory_names(directory).select("company_name").filter(F.col("company_name").isNotNull()).distinct()
    return per_company.join(known, "company_name", "left_anti")


def sector_mismatches(deals: DataFrame, directory: DataFrame) -> DataFrame:
    """Deals whose sector is none of the sectors the directory registers for the company."""
    per_pair = (
        deals.filter(F.col("company_name").isNotNull() & F.col("sector").isNotNull())
        .groupBy("company_name", F.col("sector").alias("deal_sector"))
        .agg(F.count(F.lit(1)).alias("deals"))
    )
    registered = directory_names(directory).filter(F.col("registered_sector").isNotNull()).distinct()
    matched = per_pair.join(registered, "company_name", "inner")
    verdict = matched.groupBy("company_name", "deal_sector", "deals").agg(
        F.max((F.col("registered_sector") == F.col("deal_sector")).cast("int")).alias("_agrees"),
        F.min("registered_sector").alias("registered_sector"),
    )
    return verdict.filter(F.col("_agrees") == 0).select(
        "company_name", "deal_sector", "registered_sector", F.col("deals").cast("bigint")
    )


def amount_outside_round_range(deals: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per known round: clean deals, and how many lie below, above or inside its usual range."""
    bounds = ranges.select("round", "min_amount", "max_amount")
    a = F.col("funding_amount")
    judged = deals.select("round", "funding_amount").join(bounds, "round", "inner")
    per_round = judged.groupBy("round").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count_if(a < F.col("min_amount")).alias("below"),
        F.count_if(a > F.col("max_amount")).alias("above"),
    )
    out = ranges.select("round").join(per_round, "round", "left")
    deals_n = F.coalesce(F.col("deals"), F.lit(0))
    below = F.coalesce(F.col("below"), F.lit(0))
    above = F.coalesce(F.col("above"), F.lit(0))
    return out.select(
        "round", deals_n.cast("bigint").alias("deals"), below.cast("bigint").alias("below"),
        above.cast("bigint").alias("above"), (deals_n - below - above).cast("bigint").alias("inside"),
    )


def city_country_swaps(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Landed lines whose city and country look swapped, with both put right.

    A value is misplaced when the directory has it in the other column and not in its own.
    A line is returned when one of its two values is misplaced and the other one is too, or
    is null.  ``home_city`` tells whether the directory has the company in the city put right.
    """
    clean = lambda c: title_case(normalise_text(c))
    registered = directory.select(*[clean(c).alias(c) for c in ("company_name", "city", "country")])
    places = registered.select("city", "country").unpivot([], ["city", "country"], "column", "place").filter("place IS NOT NULL")
    only = places.groupBy("place").agg(F.min("column").alias("column"), F.max("column").alias("_last")).filter(F.col("column") == F.col("_last"))
    countries = only.filter("column = 'country'").select(F.col("place").alias("_city"), F.lit(True).alias("_city_is_country"))
    cities = only.filter("column = 'city'").select(F.col("place").alias("_country"), F.lit(True).alias("_country_is_city"))
    lines = rows.select(
        "batch_id", "line_no", "company_name", "city", "country",
        clean("company_name").alias("_company"), clean("city").alias("_city"), clean("country").alias("_country"),
    )
    wrong_city, wrong_country = F.col("_city_is_country").isNotNull(), F.col("_country_is_city").isNotNull()
    swapped = lines.join(countries, "_city", "left").join(cities, "_country", "left").filter(
        (wrong_city & (wrong_country | F.col("_country").isNull())) | (wrong_country & F.col("_city").isNull())
    )
    homes = registered.dropna(subset=["company_name", "city"]).select(
        F.col("company_name").alias("_company"), F.col("city").alias("_country"), F.lit(True).alias("_home")
    )
    return swapped.join(homes.distinct(), ["_company", "_country"], "left").select(
        "batch_id", "line_no", "company_name", "city", "country", F.col("_country").alias("fixed_city"),
        F.col("_city").alias("fixed_country"), F.col("_home").isNotNull().alias("home_city"),
    )
