"""Training batches with little padding: length buckets chosen by dynamic programming.

Sequences in a batch are padded to the same length.  Given the histogram of all lengths,
dynamic programming finds the bucket boundaries for which padding every sequence up to its
bucket's boundary wastes the least.  Inside each bucket, batches take as many sequences as
fit a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundsift.session import scratch_root

BUCKETS = 16
BATCH_TOKENS = 16_384

# Lengths are counted one by one up to this; above it in as many steps for each doubling, which
# keeps the histogram small. Each step stands for the longest length in it.
EXACT_LENGTHS = 128

# Rows numbered together in one task.
CELL_ROWS = 50_000


def step_up(length: Column) -> Column:
    """``length`` rounded up to a step of the histogram."""
    step = F.pow(F.lit(2.0), F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - int(np.log2(EXACT_LENGTHS))))
    return (F.ceil(length / step) * step).cast("bigint")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` boundaries, each one of the sorted ``lengths``, that need the least padding.

    ``least[j]`` is the least number of padded tokens for the first j lengths with the buckets
    so far; the next bucket takes lengths i to j and pads them all to the last.
    """
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    least = np.where(np.arange(len(lengths) + 1) == 0, 0.0, np.inf)
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        new, cut = np.full_like(least, np.inf), np.zeros(len(least), np.int64)
        new[0] = 0
        for j in range(1, len(least)):
            cost = least[:j] + (rows[j] - rows[:j]) * lengths[j - 1]
            cut[j] = cost.argmin()
            new[j] = cost[cut[j]]
        least = new
        cuts.append(cut)
    bounds, j = [], len(lengths)
    for cut in reversed(cuts):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = cut[j]
    return bounds[::-1]


def length_buckets(docs: DataFrame, length: str = "n_tokens", buckets: int = BUCKETS) -> list[int]:
    """Boundaries over the lengths of all rows; only the histogram, of a few thousand steps, is gathered."""
    size = F.greatest(F.coalesce(length, F.lit(0)), F.lit(0))
    histogram = docs.groupBy(step_up(size).alias("step")).agg(F.max(size).alias("length"), F.count("*").alias("count"))
    rows = sorted((r["length"], r["count"]) for r in histogram.collect())
    return best_boundaries(np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64), buckets)


def packed(
    docs: DataFrame, length: str = "n_tokens", doc_id: str = "doc_id", buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """``docs`` with ``bucket`` (from 0), ``padded_length``, ``batch`` and ``place`` in the batch, both from 0.

    A batch holds rows of one bucket, and as many as fit ``batch_tokens`` once padded; a row
    longer than that is a batch of its own.  Which rows share a batch is random but fixed, as
    it follows a hash of the id.  A null or negative length counts as 0.  Repeated rows and
    rows without an id are packed like others; an empty table gives no rows.  Columns of the
    four names are replaced.
    """
    scratch_root(docs.sparkSession)
    docs = docs.checkpoint()
    bounds = length_buckets(docs, length, buckets) or [0]
    edges = F.array(*[F.lit(b).cast("bigint") for b in bounds])
    size = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0))
    bucket = F.size(F.filter(edges, lambda edge: edge < size))
    padded = docs.withColumn("bucket", bucket).withColumn("padded_length", edges[F.col("bucket")])

    # Rows get numbers within cells of a bucket, and cells start where the ones before them end,
    # so no task numbers a whole bucket.
    cells = max(1, docs.count() // CELL_ROWS)
    mixed = padded.withColumn("_order", F.xxhash64(F.col(doc_id).cast("string"), F.lit("batch")))
    mixed = mixed.withColumn("_cell", F.pmod("_order", F.lit(cells)))
    before = Window.partitionBy("bucket").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = mixed.groupBy("bucket", "_cell").count().select(
        "bucket", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("bucket", "_cell").orderBy("_order", F.col(doc_id))
    number = F.col("_start") + F.row_number().over(within) - 1
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))))
    numbered = mixed.join(starts, ["bucket", "_cell"]).withColumn("_number", number)
    return numbered.withColumns(
        {"batch": F.floor(F.col("_number") / rows).cast("bigint"), "place": (F.col("_number") % rows).cast("int")}
    ).drop("_order", "_cell", "_start", "_number")
