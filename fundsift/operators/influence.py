"""How influential investors are, judged by whom they back companies with.

A random walk goes from an investor to one of its deals, to a deal of the same company, and to that
deal's investor; now and then it starts anew anywhere.  Influence is the share of steps spent at an
investor.  The walk is as likely in both directions, so the equation for these shares is symmetric,
and conjugate gradients solve it in far fewer passes over the deals than following the walk would take.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.operators.investor_names import spelling_map
from fundsift.session import checkpointed

MOST_PASSES = 200


def backed_companies(deals: DataFrame, investors: DataFrame) -> DataFrame:
    """How many deals each known investor has with each company: ``investor_id``, ``investor_name``, ``company_name``, ``deals``."""
    named = deals.filter(F.col("company_name").isNotNull())
    spellings = spelling_map(named, investors).filter(F.col("investor_id").isNotNull()).select("investor", "investor_id", "investor_name")
    # Counted before the join, so that an investor with very many deals has one row for each company there.
    pairs = named.groupBy("investor", "company_name").agg(F.count(F.lit(1)).alias("deals"))
    return pairs.join(spellings, "investor").groupBy("investor_id", "investor_name", "company_name").agg(F.sum("deals").alias("deals"))


def investor_influence(backed: DataFrame, damping: float = 0.85, precision: float = 1e-12) -> DataFrame:
    """Per investor of ``backed_companies``: ``companies``, the number backed, and ``influence``, which sums to 1.

    Only one number for each investor comes to the driver.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    spark = backed.sparkSession
    backed = checkpointed(backed)
    known = backed.groupBy("investor_id", "investor_name").agg(F.count(F.lit(1)).alias("companies"), F.sum("deals").alias("deals"))
    investors = known.orderBy("investor_id").toPandas()
    if investors.empty:
        return known.select("investor_id", "investor_name", "companies", F.lit(0.0).alias("influence"))
    ids, root = investors["investor_id"].to_numpy(), np.sqrt(investors["deals"].to_numpy(float))
    sizes = backed.groupBy("company_name").agg(F.sum("deals").alias("size"))
    links = checkpointed(backed.join(sizes, "company_name").select("investor_id", "company_name", "deals", "size"))

    def step(shares: np.ndarray) -> np.ndarray:
        """One step of the walk, with every investor's share scaled by the root of its deals."""
        each = spark.createDataFrame(list(zip(ids.tolist(), (shares / root).tolist())), "investor_id bigint, share double")
        brought = links.join(each, "investor_id").groupBy("company_name").agg((F.sum(F.col("share") * F.col("deals")) / F.first("size")).alias("share"))
        taken = links.join(brought, "company_name").groupBy("investor_id").agg(F.sum(F.col("share") * F.col("deals")).alias("share"))
        return taken.orderBy("investor_id").toPandas()["share"].to_numpy() / root

    target = (1 - damping) / len(ids) / root
    found = root / (root @ root) * 1.0  # where the walk would stay without new starts
    rest = target - found + damping * step(found)
    direction, size = rest, rest @ rest
    for _ in range(MOST_PASSES):
        if np.abs(rest * root).sum() <= precision:
            break
        moved = direction - damping * step(direction)
        length = size / (direction @ moved)
        found, rest = found + length * direction, rest - length * moved
        direction, size = rest + (rest @ rest) / size * direction, rest @ rest
    else:
        raise RuntimeError("the influence of investors did not settle")
    influence = found * root
    scores = spark.createDataFrame(list(zip(ids.tolist(), (influence / influence.sum()).tolist())), "investor_id bigint, influence double")
    return known.join(scores, "investor_id").select("investor_id", "investor_name", "companies", "influence")
