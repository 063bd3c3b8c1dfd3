"""Matching the investor names that feeds type with the list of known investors.

Feeds vary case and spacing and add suffixes (``Acme Capital (lead)``).  Every spelling is
cut wherever a suffix could begin, and the pieces meet the known names in an equi-join, so
no spelling is compared with the whole list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsift.functions.money import money, money_round
from fundsift.functions.text import fold_case_and_spaces, strip_whitespace


def folded(name: str) -> Column:
    """A name trimmed, with single spaces, in lower case."""
    return fold_case_and_spaces(strip_whitespace(name))


def possible_names(text: Column) -> Column:
    """``text``, and its beginnings before each character that is neither letter nor digit."""
    ends = F.filter(F.sequence(F.lit(1), F.length(text) + 1), lambda i: ~F.substr(text, i, F.lit(1)).rlike(r"^[\p{L}\p{Nd}]"))
    return F.transform(ends, lambda i: F.substr(text, F.lit(1), i - 1))


def spelling_map(deals: DataFrame, investors: DataFrame) -> DataFrame:
    """One row for each investor text of the deals: its investor, deals and exact total.

    The longest known name that the text equals, or continues with a suffix, wins; then the
    smallest id.  Texts that match none have a null investor.
    """
    spellings = deals.filter(F.col("investor").isNotNull()).groupBy("investor").agg(
        F.count(F.lit(1)).alias("deals"), F.sum(money("funding_amount")).alias("total")
    )
    known = investors.filter(F.col("investor_id").isNotNull()).select(folded("investor_name").alias("name"), "investor_id", "investor_name")
    known = known.filter("name != ''").groupBy("name").agg(F.min(F.struct("investor_id", "investor_name")).alias("known"))
    pieces = spellings.select("investor", F.explode(F.array_distinct(possible_names(folded("investor")))).alias("name"))
    matched = pieces.join(known, "name").groupBy("investor").agg(F.max_by("known", F.length("name")).alias("known"))
    return spellings.join(matched, "investor", "left").select("investor", "known.investor_id", "known.investor_name", "deals", "total")


def deals_per_investor(spellings: DataFrame) -> DataFrame:
    """Spellings, deals and total of each investor, from a ``spelling_map``; unknown ones share a row."""
    return spellings.groupBy("investor_id", "investor_name").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("deals").alias("deals"), money_round(F.sum("total")).alias("total_deployed")
    )
