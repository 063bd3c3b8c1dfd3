"""Stored deals that change after loading: corrections, withdrawn files, results kept by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundsift.operators.cleaning import CLEAN_COLUMNS, CLEAN_SCHEMA, keep_positive_amounts, normalise_deals
from fundsift.operators.insights import sector_funding
from fundsift.operators.joins import null_safe_on
from fundsift.operators.lineage import file_arrivals, line_order
from fundsift.plans.store import Warehouse, overwrite_table, stored_table
from fundsift.session import checkpointed


# -- corrections ----------------------------------------------------------------------------

DEAL_KEY = ("company_name", "round", "date", "investor")
PLACE = "struct<a: timestamp, b: bigint, l: bigint>"
REPLACED_SCHEMA = f"{CLEAN_SCHEMA}, placed {PLACE}"
STANDING_SCHEMA = f"{CLEAN_SCHEMA}, versions bigint, placed {PLACE}"


def deal_versions(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """The clean deals, each with ``placed``, the first line that reports it in order of arrival."""
    lines = rows.join(file_arrivals(batches), "batch_id", "left")
    deals = keep_positive_amounts(normalise_deals(lines, keep=("batch_id", "line_no", "arrived_at")))
    return deals.groupBy(*CLEAN_COLUMNS).agg(F.min(line_order().cast(PLACE)).alias("placed"))


def with_newest(versions: DataFrame) -> DataFrame:
    """Each version with the number of ``versions`` of its deal, and where the ``newest`` of them was placed.

    Versions are one deal when company, round, date and investor agree, nulls too.  Without a
    company or date a version can't be matched and is a deal of its own.
    """
    unmatched = F.when(F.col("company_name").isNull() | F.col("date").isNull(), F.col("placed"))
    deal = Window.partitionBy(*DEAL_KEY, unmatched)
    return versions.withColumns({"versions": F.count(F.lit(1)).over(deal), "newest": F.max("placed").over(deal)})


def store_corrected(rows: DataFrame, batches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Bring the stored deals up to date with landed lines: the newest version of every deal stands.

    The versions that were replaced are kept in a history table.  Only deals that the lines report are
    worked out anew, from their stored versions and the new ones; so files may come one by one, in any
    order and repeatedly.  The history is written first: after a failed load, loading again mends it.
    """
    spark, versions = rows.sparkSession, deal_versions(rows, batches)
    standing = stored_table(spark, warehouse.deals, STANDING_SCHEMA)
    replaced = stored_table(spark, warehouse.replaced_deals, REPLACED_SCHEMA)
    others = [replaced.limit(0), standing.limit(0)]
    # The first load has nothing to compare with.
    if not (standing.isEmpty() and replaced.isEmpty()):
        new = checkpointed(versions)
        reported = new.select(*[F.col(c).alias(f"_{c}") for c in DEAL_KEY]).distinct()
        split = lambda stored, how: stored.join(reported, null_safe_on(stored, reported, [(c, f"_{c}") for c in DEAL_KEY]), how)
        known = split(standing, "left_semi").drop("versions").unionByName(split(replaced, "left_semi"))
        versions = known.unionByName(new).groupBy(*CLEAN_COLUMNS).agg(F.min("placed").alias("placed"))
        others = [split(replaced, "left_anti"), split(standing, "left_anti")]
    changed = checkpointed(with_newest(versions))
    older = changed.filter("placed < newest").drop("versions", "newest")
    overwrite_table(others[0].unionByName(older), warehouse.replaced_deals)
    return overwrite_table(others[1].unionByName(changed.filter("placed = newest").drop("newest")), warehouse.deals).drop("placed")


# -- withdrawn files --------------------------------------------------------------------------

DELIVERY_SCHEMA = f"batch_id bigint, {CLEAN_SCHEMA}"


def _store_deliveries(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    kept = overwrite_table(deliveries, warehouse.deliveries)
    return overwrite_table(kept.select(*CLEAN_COLUMNS).distinct(), warehouse.deals)


def load_files(spark: SparkSession, rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the deals of landed lines to the stored table, remembering which files delivered each."""
    new = keep_positive_amounts(normalise_deals(rows, keep=("batch_id",)))
    known = stored_table(spark, warehouse.deliveries, DELIVERY_SCHEMA)
    return _store_deliveries(known.unionByName(new).distinct(), warehouse)


def withdraw_file(spark: SparkSession, batch_id: int, warehouse: Warehouse) -> DataFrame:
    """Take a file back out of the stored table; deals that other files delivered too stay."""
    known = stored_table(spark, warehouse.deliveries, DELIVERY_SCHEMA)
    return _store_deliveries(known.filter(~F.col("batch_id").eqNullSafe(batch_id)), warehouse)


# -- results kept by run ------------------------------------------------------------------------

def yearly_runs(rows: DataFrame, batches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """One load for each year in which files arrived, and the sector results that each load saved.

    A load replaces the stored table with the deals of all files up to the end of its year.
    Lines are cleaned once: a deal belongs to every load from the year that first brought it.
    ``new_deals`` is what a load added to a sector.
    """
    years = batches.select("batch_id", F.year("arrived_at").alias("run_year")).filter(F.col("run_year").isNotNull())
    deals = keep_positive_amounts(normalise_deals(rows.join(years, "batch_id"), keep=("run_year",)))
    first_seen = checkpointed(deals.groupBy(*CLEAN_COLUMNS).agg(F.min("run_year").alias("first_year")))
    results = None
    for (year,) in years.select("run_year").distinct().orderBy("run_year").collect():
        stored = overwrite_table(first_seen.filter(F.col("first_year") <= year).select(*CLEAN_COLUMNS), warehouse.deals)
        result = sector_funding(stored).select(F.lit(year).alias("run_year"), "sector", "deals", "total_funding")
        saved = overwrite_table(result, f"{warehouse.insights}/sector_funding_{year}")
        results = saved if results is None else results.unionByName(saved)
    if results is None:
        return rows.sparkSession.createDataFrame([], "run_year int, sector string, deals bigint, total_funding double, new_deals bigint")
    before = F.lag("deals", 1, 0).over(Window.partitionBy("sector").orderBy("run_year"))
    return results.withColumn("new_deals", F.col("deals") - before)
