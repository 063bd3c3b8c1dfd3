"""Filling in missing deal sectors from the company's other deals and the directory.

The model is a ranked set of lookups learned with aggregates: the sector a company's
labelled deals most often carry; else the sector the directory registers for it; else
the most common sector of deals in the same city; else the most common sector overall.
Ties go to the alphabetically smallest sector, so the same input gives the same
predictions.  Every lookup table has one row per key and joins without gathering groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsift.functions.text import normalise_text, title_case
from fundsift.operators.cleaning import CLEAN_COLUMNS


def _mode(labelled: DataFrame, key: str, out: str) -> DataFrame:
    counts = labelled.filter(F.col(key).isNotNull()).groupBy(key, "sector").agg(F.count(F.lit(1)).alias("_n"))
    best = Window.partitionBy(key).orderBy(F.desc("_n"), F.asc("sector"))
    return counts.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") == 1).select(key, F.col("sector").alias(out))


def fit_sector_lookups(labelled: DataFrame, directory: DataFrame) -> dict[str, DataFrame]:
    """The lookup tables learned from deals with a known sector."""
    known = labelled.select("sector").distinct()
    registered = directory.select(
        title_case(normalise_text("company_name")).alias("company_name"),
        title_case(normalise_text("sector")).alias("sector"),
    ).filter(F.col("company_name").isNotNull() & F.col("sector").isNotNull())
    registered = registered.join(known, "sector", "left_semi").groupBy("company_name").agg(F.min("sector").alias("p_directory"))
    overall = labelled.groupBy("sector").agg(F.count(F.lit(1)).alias("_n"))
    overall = overall.orderBy(F.desc("_n"), F.asc("sector")).limit(1).select(F.col("sector").alias("p_overall"))
    return {
        "company": _mode(labelled, "company_name", "p_company"),
        "directory": registered,
        "city": _mode(labelled, "city", "p_city"),
        "overall": overall,
    }


def predict_sector(unlabelled: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """``unlabelled`` rows with ``predicted_sector`` added from the learned lookups."""
    out = unlabelled.join(lookups["company"], "company_name", "left")
    out = out.join(lookups["directory"], "company_name", "left")
    out = out.join(lookups["city"], "city", "left")
    out = out.withColumn("_one", F.lit(1)).join(F.broadcast(lookups["overall"].withColumn("_one", F.lit(1))), "_one", "left")
    predicted = F.coalesce("p_company", "p_directory", "p_city", "p_overall")
    return out.select(*CLEAN_COLUMNS, predicted.alias("predicted_sector"))


def impute_sectors(deals: DataFrame, directory: DataFrame) -> DataFrame:
    """Clean deals without a sector, with the predicted sector."""
    labelled = deals.filter(F.col("sector").isNotNull())
    lookups = fit_sector_lookups(labelled, directory)
    return predict_sector(deals.filter(F.col("sector").isNull()), lookups)
