"""Amounts typed ten times too large or a thousand times too small.

Deals of one round lie within a range much narrower than a thousandfold.  An amount outside its
round's range that comes to lie inside once the error is taken back was most likely mistyped.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.functions.money import money, money_round
from fundsift.operators.cleaning import CLEAN_COLUMNS

TOO_LARGE, TOO_SMALL = 10.0, 0.001

# Amounts up to this share beyond the range may be right: rates of exchange vary.
TOLERANCE = 0.02


def scale_errors(deals: DataFrame, rounds: DataFrame) -> DataFrame:
    """Deals with an ``amount_usd`` that look wrongly scaled, with ``factor`` and ``corrected_amount``.

    ``factor`` is what the right amount was multiplied by.  Amounts are judged in dollars and corrected in
    the deal's currency.  Deals without a known round are left out.
    """
    ranges = rounds.select("round", "min_amount", "max_amount")
    amount, low, high = F.col("amount_usd"), F.col("min_amount") * (1 - TOLERANCE), F.col("max_amount") * (1 + TOLERANCE)
    usual = lambda a: (a >= low) & (a <= high)
    factor = F.when((amount > high) & usual(amount / TOO_LARGE), TOO_LARGE).when((amount < low) & usual(amount / TOO_SMALL), TOO_SMALL)
    exact = money("funding_amount")
    corrected = F.when(F.col("factor") == TOO_LARGE, exact * F.lit(Decimal("0.1"))).otherwise(exact * F.lit(1000))
    found = deals.join(ranges, "round").withColumn("factor", factor).filter(F.col("factor").isNotNull())
    return found.select(*CLEAN_COLUMNS, "currency", "factor", money_round(corrected).alias("corrected_amount"))
