"""Approximate statistics with stated error, for when exact answers cost too much.

All of them are mergeable aggregates: each partition builds a small summary, summaries
merge across the cluster, and no group or value list is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def approx_quantiles(deals: DataFrame, value: str, groups: tuple[str, ...], probabilities: tuple[float, ...],
                     names: tuple[str, ...], accuracy: int = 10_000) -> DataFrame:
    """Quantiles per group with rank error at most 1/accuracy of the group's size.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group and returns values
    present in the data.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy).alias("_q")
    out = deals.groupBy(*groups).agg(F.count(F.col(value)).cast("bigint").alias("deals"), q)
    return out.select(*groups, "deals", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_median(deals: DataFrame, value: str, accuracy: int = 100_000) -> DataFrame:
    """One row: the row count and an approximate median with rank error at most
    1/accuracy (null when there are no rows)."""
    return deals.agg(
        F.count(F.col(value)).cast("bigint").alias("deals"),
        F.percentile_approx(value, 0.5, accuracy).alias("median_amount"),
    )


def approx_distinct(deals: DataFrame, value: str, groups: tuple[str, ...], rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct ``value`` per group.

    With rsd 0.01 the typical error is 1%, and less in small groups, whose size follows from
    the number of registers still empty.
    """
    return deals.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("bigint").alias("deals"),
        F.approx_count_distinct(value, rsd).cast("bigint").alias("companies"),
    )


def heavy_hitters(deals: DataFrame, value: str, min_share: float = 0.005) -> DataFrame:
    """Values on at least ``min_share`` of the non-null rows, with their row counts.

    Candidates come from Spark's ``freqItems`` (a one-pass frequent-items summary that
    keeps every value above its support threshold, possibly with a few extra); at most
    1/support candidates exist, so they are broadcast safely and counted exactly in a
    second pass, and values under ``min_share`` are dropped.
    """
    present = deals.select(value).filter(F.col(value).isNotNull())
    support = min_share * 0.8
    candidates = present.stat.freqItems([value], support).select(F.explode(f"{value}_freqItems").alias(value))
    counted = present.join(candidates, value, "left_semi")
    per_value = counted.groupBy(value).agg(F.count(F.lit(1)).cast("bigint").alias("deals"))
    total = present.agg(F.count(F.lit(1)).alias("_n"))
    return per_value.join(F.broadcast(total), F.col("deals") >= F.col("_n") * F.lit(min_share), "inner").select(value, "deals")
