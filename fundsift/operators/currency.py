"""Deals in rupees and in dollars, made comparable."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.functions.money import exact_mean, money, money_round
from fundsift.operators.cleaning import CLEAN_COLUMNS, clean_deals

RUPEES_PER_USD = Decimal(80)


def usd_deals(raw: DataFrame, rupees_per_usd: Decimal | int = RUPEES_PER_USD) -> DataFrame:
    """The clean deals with ``currency`` (INR if the amount was written with ₹, else USD) and
    ``amount_usd``, to cents.

    Deals that differ only in currency are different deals.  The rate may have four decimal places.
    """
    rate = int(rupees_per_usd * 10_000)
    if rate <= 0 or rate != rupees_per_usd * 10_000:
        raise ValueError(f"the rate must be positive, with at most four decimal places, not {rupees_per_usd}")
    marked = raw.withColumn("currency", F.when(F.col("funding_amount").contains("₹"), "INR").otherwise("USD"))
    amount = money("funding_amount")
    dollars = F.when(F.col("currency") == "INR", exact_mean(amount * F.lit(10_000), F.lit(rate))).otherwise(money_round(amount))
    return clean_deals(marked, extra=("currency",)).select(*CLEAN_COLUMNS, "currency", dollars.alias("amount_usd"))
