"""From which file on a feed's data quality became better or worse.

The files of a feed are split where the issues for each line differ most before and after.  A split
only counts if the same files in random order hardly ever show one as clear; then both sides are
searched in the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.operators.cleaning import CLEAN_COLUMNS, normalise_deals

# Fewest files of a period, random orders tried, and how many of them may show as clear a split.
LEAST_FILES = 3
ORDERS = 399
MOST_AS_CLEAR = 7

# Files with so many lines have half the weight of very large ones, whose issues vary for other reasons than size.
HALF_WEIGHT_LINES = 50

PERIOD_SCHEMA = "feed string, first_batch_id bigint, last_batch_id bigint, files bigint, lines bigint, issues_per_line double"


def file_issues(rows: DataFrame) -> DataFrame:
    """Per file with lines: ``lines`` and ``issues``, which are lines repeated within the file, and deals without
    an amount, with one of zero or less, or without a date."""
    deals = normalise_deals(rows, keep=("batch_id",)).groupBy("batch_id", *CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    amount = F.col("funding_amount")
    faults = F.count_if(amount.isNull()) + F.count_if(amount <= 0) + F.count_if(F.col("date").isNull())
    return deals.groupBy("batch_id").agg(F.sum("n").alias("lines"), (F.sum(F.col("n") - 1) + faults).alias("issues"))


def clearest_split(level: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """How clear the clearest split of a series is, and where its second part starts."""
    before, total = weight.cumsum()[:-1], weight.sum()
    difference = (level * weight).cumsum()[:-1] - before * (level @ weight / total)
    clear = difference**2 / (before * (total - before))
    clear[: LEAST_FILES - 1] = clear[len(clear) - LEAST_FILES + 1 :] = -1
    return float(clear.max()), int(clear.argmax()) + 1


def period_starts(level: np.ndarray, weight: np.ndarray) -> list[int]:
    """Where periods of steady quality start in a series of files."""
    random = np.random.default_rng(0)
    starts, open_ = [0], [(0, len(level))]
    while open_:
        start, end = open_.pop()
        if end - start < 2 * LEAST_FILES:
            continue
        own, heavy = level[start:end], weight[start:end]
        found, at = clearest_split(own, heavy)
        as_clear = 0
        for _ in range(ORDERS):
            order = random.permutation(end - start)
            as_clear += clearest_split(own[order], heavy[order])[0] >= found * (1 - 1e-9)
            if as_clear > MOST_AS_CLEAR:
                break
        else:
            starts.append(start + at)
            open_ += [(start, start + at), (start + at, end)]
    return sorted(starts)


def split_history(files: pa.Table) -> pa.Table:
    """The periods of one feed."""
    files = files.combine_chunks().sort_by([("arrived_at", "ascending"), ("batch_id", "ascending")])
    lines, issues, ids = (files[c].to_numpy() for c in ("lines", "issues", "batch_id"))
    starts = np.array(period_starts(issues / lines, lines / (lines + HALF_WEIGHT_LINES)))
    ends = np.append(starts[1:], len(ids))
    total = np.add.reduceat(lines, starts)
    return pa.table({
        "feed": pa.array([files["feed"][0].as_py()] * len(starts), pa.string()), "first_batch_id": ids[starts], "last_batch_id": ids[ends - 1],
        "files": ends - starts, "lines": total, "issues_per_line": np.add.reduceat(issues, starts) / total,
    })


def quality_periods(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Each feed's history in periods of steady quality, which follow each other.  Files without lines or feed are left out."""
    files = batches.filter(F.col("feed").isNotNull()).select("batch_id", "feed", "arrived_at").join(file_issues(rows), "batch_id")
    return files.groupBy("feed").applyInArrow(split_history, PERIOD_SCHEMA)
