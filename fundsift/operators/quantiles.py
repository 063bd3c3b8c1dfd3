"""Exact and approximate quantiles that hold up when one group holds a third of the data.

Spark's ``median``/``percentile`` keep every distinct value of a group in one buffer, so
a huge group lands in one task.  ``exact_median`` instead narrows a value range per group
with histograms: each round buckets the values still in range, counts per bucket with a
partial aggregate, and keeps only the bucket that holds the wanted rank.  When the range
holds few enough rows it ranks them exactly.  Every round is a distributed scan and only
per-group state (a few rows per group) moves between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsift.functions.money import MONEY
from fundsift.operators.joins import null_safe_on
from fundsift.session import checkpointed

# Buckets per refinement round.
BUCKETS = 4096
# A rank is resolved exactly once its value range holds at most this many rows.
EXACT_ROWS = 1_000_000
# Safety bound on refinement rounds; each round shrinks every range strictly.
MAX_ROUNDS = 64


def _state_key(g: str) -> str:
    return f"_g_{g}"


def _attach(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join per-group state ``right`` (group columns named ``_g_*``) onto ``left``.

    ``left`` carries the same ``_g_*`` columns.  Group keys compare nulls as equal.  With
    no group columns there is a single group, so ``right`` has a handful of rows and is
    broadcast on a constant key.
    """
    if keys:
        renamed = right.select(*[F.col(k).alias(k + "_r") for k in keys], *[c for c in right.columns if c not in keys])
        cond = null_safe_on(left, renamed, [(k, k + "_r") for k in keys])
        return left.join(renamed, cond, how).drop(*[k + "_r" for k in keys])
    return left.withColumn("_one", F.lit(1)).join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one", how).drop("_one")


def select_ranks(values: DataFrame, value: str, groups: tuple[str, ...], targets: DataFrame) -> DataFrame:
    """The exact k-th smallest value for each (group, target) row of ``targets``.

    ``targets`` has the group columns renamed ``_g_<name>``, ``_t`` (target id) and ``_k``
    (1-based rank).  Returns those columns plus ``_value``.
    """
    keys = [_state_key(g) for g in groups]
    vals = values.select(*[F.col(g).alias(k) for g, k in zip(groups, keys)], F.col(value).alias("_v"))
    vals = vals.filter(F.col("_v").isNotNull())
    bounds = vals.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_cnt"))
    state = _attach(targets, bounds, keys).select(*keys, "_t", "_k", "_lo", "_hi", "_cnt")
    state = checkpointed(state.withColumn("_below", F.lit(0).cast("bigint")))
    solved = []
    for _ in range(MAX_ROUNDS):
        done = state.filter(F.col("_lo") == F.col("_hi")).select(*keys, "_t", "_k", F.col("_lo").alias("_value"))
        solved.append(done)
        state = state.filter(F.col("_lo") < F.col("_hi"))
        largest = state.agg(F.max("_cnt")).first()[0]
        if largest is None:
            break
        joined = _attach(vals, state, keys).filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        part = Window.partitionBy(*keys, "_t")
        if largest <= EXACT_ROWS:
            counted = joined.groupBy(*keys, "_t", "_k", "_below", "_v").agg(F.count(F.lit(1)).alias("_c"))
            ordered = part.orderBy("_v")
            ranked = counted.withColumn("_upto", F.col("_below") + F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            hit = ranked.filter((F.col("_upto") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_upto")))
            solved.append(checkpointed(hit.select(*keys, "_t", "_k", F.col("_v").alias("_value"))))
            break
        span = (F.col("_hi") - F.col("_lo")).cast("double")
        pos = F.floor((F.col("_v") - F.col("_lo")).cast("double") / span * F.lit(BUCKETS))
        bucketed = joined.withColumn("_b", F.least(pos.cast("int"), F.lit(BUCKETS - 1)))
        hist = bucketed.groupBy(*keys, "_t", "_k", "_below", "_b").agg(
            F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_blo"), F.max("_v").alias("_bhi")
        )
        ranked = hist.withColumn(
            "_upto", F.col("_below") + F.sum("_c").over(part.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
        )
        hit = ranked.filter((F.col("_upto") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_upto")))
        state = checkpointed(hit.select(
            *keys, "_t", "_k", F.col("_blo").alias("_lo"), F.col("_bhi").alias("_hi"),
            F.col("_c").alias("_cnt"), (F.col("_upto") - F.col("_c")).alias("_below"),
        ))
    else:
        raise RuntimeError("exact rank selection did not converge")
    out = solved[0]
    for extra in solved[1:]:
        out = out.unionByName(extra)
    return out


def exact_median(df: DataFrame, value: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """Exact median of ``value`` per group by the money rule, however large a group is.

    Values are taken as 6-place decimals; the median is the middle value, or the exact
    mean of the two middle values, rounded to cents with halves away from zero.
    Returns the group columns, ``deals`` (rows with a value) and ``median_amount``.
    Groups compare nulls as equal, like ``groupBy``.
    """
    # The selection scans the values once per round; keep just the group and value
    # columns, materialised once, rather than recomputing the input each time.  Values keep
    # their own type, which has the same order as decimals and is compared much faster.
    vals = checkpointed(df.select(*groups, F.when(F.col(value).cast(MONEY).isNotNull(), F.col(value)).alias("_m")))
    keys = [_state_key(g) for g in groups]
    counts = vals.groupBy(*groups).agg(F.count("_m").alias("deals"))
    counts = checkpointed(counts.select(*[F.col(g).alias(k) for g, k in zip(groups, keys)], "deals"))
    targets = counts.filter(F.col("deals") > 0).select(
        *keys,
        F.explode(F.array(
            F.struct(F.lit(0).alias("_t"), ((F.col("deals") + 1) / 2).cast("bigint").alias("_k")),
            F.struct(F.lit(1).alias("_t"), (F.floor(F.col("deals") / 2) + 1).cast("bigint").alias("_k")),
        )).alias("_x"),
    ).select(*keys, "_x._t", "_x._k")
    picked = select_ranks(vals, "_m", groups, targets)
    medians = picked.groupBy(*keys).agg(
        F.round((F.sum(F.col("_value").cast(MONEY)) / F.lit(2)).cast("decimal(30,7)"), 2).cast("double").alias("median_amount")
    )
    joined = _attach(counts, medians, keys, "left")
    return joined.select(*[F.col(k).alias(g) for k, g in zip(keys, groups)], "deals", "median_amount")
