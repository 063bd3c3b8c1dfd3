"""Deals against the order of funding rounds: which contradict it, and how companies move on.

A company can have any number of deals, but only so many dates and rounds.  Deals are first counted
by company, date and round, so that even the largest company fits into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.operators.cleaning import CLEAN_COLUMNS
from fundsift.operators.quantiles import exact_median

FOUND_SCHEMA = "company_name string, date date, stage_order int, status string, misplaced_deals bigint"


def staged_deals(deals: DataFrame, rounds: DataFrame) -> DataFrame:
    """The deals of a known company, date and round, with the round's ``stage_order``."""
    stages = rounds.select("round", F.col("stage_order").cast("int").alias("stage_order"))
    return deals.filter(F.col("company_name").isNotNull() & F.col("date").isNotNull()).join(stages, "round")


def heaviest_order(stages: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each entry, the weight of the heaviest sequence without a falling stage that ends there."""
    _, ranks = np.unique(stages, return_inverse=True)
    best = [0] * (int(ranks.max(initial=0)) + 1)  # by stage: the heaviest sequence that ends at most there
    found = []
    for rank, weight in zip(ranks.tolist(), weights.tolist()):
        total = best[rank] + weight
        found.append(total)
        while rank < len(best) and best[rank] < total:
            best[rank] = total
            rank += 1
    return np.array(found, np.int64)


def find_misplaced(stages: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Which entries of a company, by date and stage, drop out of all, or some, of its longest orderly histories.

    Every longest history covers the whole way from nothing to its weight, each entry a stretch of it.  So an
    entry is in all of them exactly if no other entry's stretch overlaps its own.  Also gives the weight left out.
    """
    until = heaviest_order(stages, weights)
    onwards = heaviest_order(-stages[::-1], weights[::-1])[::-1]
    longest = int(until.max())
    possible = until + onwards - weights == longest
    start, end = until[possible] - weights[possible], until[possible]
    alone = np.searchsorted(np.sort(start), end) - np.searchsorted(np.sort(end), start, "right") == 1
    status = np.full(len(weights), "misplaced", object)
    status[possible] = np.where(alone, None, "doubtful")
    return status, int(weights.sum()) - longest


def find_in_companies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``find_misplaced`` for many companies at a time, each with its ``cells`` in order."""
    for batch in batches:
        lengths = batch["cells"].value_lengths().to_numpy()
        cells = batch["cells"].flatten()
        dates, stages, deals = cells.flatten()
        ends = np.cumsum(lengths)
        found = [find_misplaced(s, w) for s, w in zip(np.split(stages.to_numpy(), ends[:-1]), np.split(deals.to_numpy(), ends[:-1]))] if len(ends) else []
        status = pa.array([s for some, _ in found for s in some], pa.string())
        names = batch["company_name"].take(pa.array(np.repeat(np.arange(len(lengths)), lengths)))
        misplaced = pa.array(np.repeat(np.array([n for _, n in found], np.int64), lengths))
        out = pa.RecordBatch.from_arrays([names, dates, stages, status, misplaced], ["company_name", "date", "stage_order", "status", "misplaced_deals"])
        yield out.filter(status.is_valid())


def misplaced_deals(staged: DataFrame) -> DataFrame:
    """Deals of ``staged_deals`` whose dates contradict the order of rounds.

    ``misplaced_deals`` is the smallest number of the company's deals that must go so that no later deal
    has an earlier round.  A deal that is in every such set is ``misplaced``, one in only some is ``doubtful``.
    """
    key = ["company_name", "date", "stage_order"]
    cells = staged.groupBy(*key).agg(F.count(F.lit(1)).alias("deals"))
    companies = cells.groupBy("company_name").agg(F.sort_array(F.collect_list(F.struct("date", "stage_order", "deals"))).alias("cells"))
    # Where the stages never fall, nothing is misplaced.
    disorderly = companies.filter(F.col("cells.stage_order") != F.sort_array("cells.stage_order"))
    found = disorderly.mapInArrow(find_in_companies, FOUND_SCHEMA)
    return staged.join(found, key).select(*CLEAN_COLUMNS, "stage_order", "status", "misplaced_deals")


def round_graduation(staged: DataFrame) -> DataFrame:
    """By round and year of entering it: companies, how many had a later round afterwards, and the median days until then."""
    cells = staged.select("company_name", "date", "round", "stage_order").distinct()
    entries = cells.groupBy("company_name", "round", "stage_order").agg(F.min("date").alias("entered"))
    later = cells.select("company_name", F.col("date").alias("next"), F.col("stage_order").alias("next_stage"))
    ahead = entries.join(later, "company_name").filter("next > entered AND next_stage > stage_order")
    waits = ahead.groupBy("company_name", "round", "entered").agg(F.min("next").alias("next"))
    waits = waits.select("round", F.year("entered").alias("entry_year"), F.datediff("next", "entered").alias("days"))
    medians = exact_median(waits, "days", ("round", "entry_year"))
    entered = entries.groupBy("round", F.year("entered").alias("entry_year")).agg(F.count(F.lit(1)).alias("companies"))
    return entered.join(medians, ["round", "entry_year"], "left").select(
        "round", "entry_year", "companies", F.coalesce("deals", F.lit(0)).cast("bigint").alias("moved_on"), F.col("median_amount").alias("median_days")
    )
