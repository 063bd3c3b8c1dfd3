"""Invented deals that keep the links between sector, city, round and size of the real ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.operators.cleaning import CLEAN_COLUMNS
from fundsift.operators.numbering import number_rows
from fundsift.operators.sampling import fine_uniform

GENERATED = tuple(c for c in CLEAN_COLUMNS if c != "year")

# What an invented deal takes from one deal, from the next, and from the two after that.
DONATED = (("sector", "city", "round", "funding_amount"), ("company_name", "country"), ("investor",), ("date",))


def lifelike_deals(deals: DataFrame, rows: int | None = None, seed: int = 42) -> DataFrame:
    """``rows`` invented deals, by default as many as there are ``deals``.

    The deals are put in random order.  Each invented one takes sector, city, round and the number of digits
    of its amount from one deal, company and country from the next, and investor and date from the two after
    that.  The digits themselves are drawn anew.  The same deals and seed give the same rows.
    """
    order = [fine_uniform(seed, *CLEAN_COLUMNS), *CLEAN_COLUMNS]
    shuffled = number_rows(deals.select(*CLEAN_COLUMNS), order, "place")
    known = shuffled.count()
    rows = known if rows is None else rows
    if rows < 0 or rows and not known:
        raise ValueError(f"{rows} deals can't be made from {known}")
    if not rows:
        return deals.select(*GENERATED).limit(0)
    # Whole rounds through all deals, and the first few of a last one.
    rounds = F.lit(rows // known) + F.when(F.col("place") <= rows % known, 1).otherwise(0)
    # Every deal hands its values to the invented ones that take them.  Neighbours are stored together, so most
    # values meet before they are shuffled.
    types, handed = dict(shuffled.dtypes), []
    for step, taken in enumerate(DONATED):
        taker = F.pmod(F.col("place") - 1 - step * F.col("round_no"), F.lit(known)) + 1
        values = [(F.col(c) if c in taken else F.lit(None).cast(types[c])).alias(c) for c in GENERATED]
        handed.append(F.struct(taker.alias("place"), *values))
    given = shuffled.withColumn("round_no", F.explode(F.sequence(F.lit(1), F.lit(-(-rows // known)))))
    given = given.select("round_no", F.explode(F.array(*handed)).alias("_given")).select("round_no", "_given.*")
    made = given.filter(F.col("round_no") <= rounds).groupBy("place", "round_no").agg(*[F.max(c).alias(c) for c in GENERATED])
    made = made.withColumn("draw", fine_uniform(seed, "place", "round_no"))
    digits = F.length(F.floor("funding_amount").cast("decimal(38,0)").cast("string"))
    least = F.when(digits > 1, F.pow(F.lit(10.0), digits - 1)).otherwise(0.01)
    cents = F.floor(least * F.pow(F.pow(F.lit(10.0), digits) / least, F.col("draw")) * 100) / 100
    return made.withColumn("funding_amount", F.greatest(cents, least)).select(*GENERATED)
