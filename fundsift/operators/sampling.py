"""Samples of the deals that keep totals unbiased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundsift.operators.cleaning import CLEAN_COLUMNS


def fine_uniform(seed: int, *columns: str) -> Column:
    """A number between 0 and 1, never either, that depends only on the seed and the row's values."""
    digest = F.md5(F.to_json(F.struct(F.lit(seed).alias("seed"), *columns), {"ignoreNullFields": "false"}))
    return (F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") + 0.5) / 2.0**52


def balanced_sample(deals: DataFrame, quota: int = 100, seed: int = 42, groups: tuple[str, ...] = ("sector", "year")) -> DataFrame:
    """``quota`` deals of each group, with ``weight``; smaller groups are taken whole, with weight 1.

    Each deal's priority is its amount divided by a random number, and the highest priorities are drawn.  With
    the first priority not drawn as the limit, a deal stands for the limit or for its own amount, whichever is
    more.  Weighted totals of a group, or of any part of it, are then unbiased over all seeds.
    """
    if quota < 1:
        raise ValueError(f"the quota must be at least 1, not {quota}")
    ranked = deals.select(*CLEAN_COLUMNS, (F.col("funding_amount") / fine_uniform(seed, *CLEAN_COLUMNS)).alias("priority"))
    group = Window.partitionBy(*groups)
    order = group.orderBy(F.desc("priority"), *CLEAN_COLUMNS)
    drawn = ranked.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= quota + 1)
    limit = F.coalesce(F.max(F.when(F.col("place") > quota, F.col("priority"))).over(group), F.lit(0.0))
    weighed = drawn.withColumn("weight", F.greatest(F.lit(1.0), limit / F.col("funding_amount")))
    return weighed.filter(F.col("place") <= quota).select(*CLEAN_COLUMNS, "weight")
