"""The whole deal job: read landed lines, clean, store, log the run, audit, answer.

One entry point, ``run_funding_etl``.  The raw text is parsed once, in the pass that
writes the deals table; the cleaning funnel's counts are observed during that same
write.  The run record is appended only after the write succeeded.  The audit and the
insight queries then read the stored Parquet table, and the quality report is saved as
JSON before any insight query runs.  Any failure raises.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundsift.operators import cleaning, insights, quality
from fundsift.operators.numbering import in_place, positioned
from fundsift.plans.store import Warehouse, append_run_record, overwrite_table
from fundsift.operators.cleaning import FUNNEL_COLUMNS


@dataclass
class EtlResult:
    """What one run produced: the stored table, its audit, history and answers."""

    deals: DataFrame
    funnel: dict[str, int]
    report: DataFrame
    run_history: DataFrame
    results: dict[str, StoredResult]

    @property
    def insights(self) -> dict[str, DataFrame]:
        """The answers by name, each in its query's order."""
        return {name: result.frame for name, result in self.results.items()}


def store_clean_deals(raw: DataFrame, path: str, extra: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, int]]:
    """Clean ``raw`` landed lines and replace the table at ``path``; return it and the funnel.

    The funnel (lines in, removed as duplicates, for a missing amount, for a
    non-positive amount, rows out) is observed on the de-duplicated rows during the
    write, so no extra pass over the data is made.  ``extra`` columns are stored too, and
    rows that differ in them are different deals.
    """
    normalised = cleaning.normalise_deals(cleaning.clean_extra(raw, extra), keep=extra)
    grouped = cleaning.distinct_with_copies(normalised)
    observation = Observation(f"cleaning_funnel_{uuid.uuid4().hex[:12]}")
    observed = grouped.observe(observation, *cleaning.funnel_metrics())
    kept = cleaning.keep_positive_amounts(observed).select(*cleaning.CLEAN_COLUMNS, *extra)
    stored = overwrite_table(kept, path)
    metrics = observation.get
    return stored, {name: int(metrics.get(name) or 0) for name in FUNNEL_COLUMNS}


@dataclass
class StoredResult:
    """A query's result as stored: ``position`` and its columns, numbered ``c0``, ``c1``, ..., whatever their names are."""

    rows: DataFrame
    names: list[str]

    @property
    def frame(self) -> DataFrame:
        """The result under its own names, in the query's order."""
        return self.rows.orderBy("position").drop("position").toDF(*self.names)


def store_result(result: DataFrame, folder: str) -> StoredResult:
    """Store a query's result, of any size, with the place of each row.

    Values that Parquet has no type for, such as intervals, are stored as text.
    """
    plain = result.toDF(*[f"c{i}" for i in range(len(result.columns))])
    foreign = {f.name: F.col(f.name).cast("string") for f in plain.schema if f.dataType.typeName() in ("interval", "void")}
    in_place(plain.withColumns(foreign)).write.parquet(folder)
    return StoredResult(positioned(result.sparkSession.read.parquet(folder)), result.columns)


def store_insights(deals: DataFrame, path: str, queries: dict[str, insights.Query]) -> dict[str, StoredResult]:
    """Run named queries on the stored deals, store each result, and return the stored results.

    Every run has a folder of its own, and every result a numbered one in it.  A failing query raises.
    """
    folder = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return {name: store_result(result, f"{folder}/{i}") for i, (name, result) in enumerate(insights.run_insights(deals, queries).items())}


def run_funding_etl(
    spark: SparkSession, raw: DataFrame, warehouse: Warehouse, queries: dict[str, insights.Query] | None = None, extra: tuple[str, ...] = ()
) -> EtlResult:
    """Run the deal job end to end on ``raw`` landed lines into ``warehouse``.

    Re-running on the same input replaces the deals table (one copy) and adds a run record.
    ``queries`` replaces the six insight queries by the caller's own: functions of the deals, or
    SQL texts over the table ``companies``.  ``extra`` names further columns to store.
    """
    stored, funnel = store_clean_deals(raw, warehouse.deals, extra)
    history = append_run_record(spark, warehouse.run_history, funnel["rows_out"])
    report = quality.quality_report(stored)
    saved_report = quality.save_report_json(report, f"{warehouse.quality_report}/run-{uuid.uuid4().hex[:12]}")
    results = store_insights(stored, warehouse.insights, queries or insights.INSIGHT_QUERIES)
    return EtlResult(deals=stored, funnel=funnel, report=saved_report, run_history=history, results=results)


def funnel_frame(spark: SparkSession, funnel: dict[str, int]) -> DataFrame:
    """The funnel counts as a one-row frame."""
    return spark.createDataFrame([tuple(funnel[c] for c in FUNNEL_COLUMNS)], ", ".join(f"{c} bigint" for c in FUNNEL_COLUMNS))
