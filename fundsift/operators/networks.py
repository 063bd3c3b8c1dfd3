"""Groups linked through deals: investor syndicates and company rename chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.functions.text import strip_whitespace
from fundsift.operators.graph import connected_components
from fundsift.session import checkpointed

# A company name that mentions its former name, e.g. "Acme Robotics (Formerly Acme Labs)".
_FORMERLY = r"(?s)^(.*?) \(Formerly ([^)]*)\)"


def investor_syndicates(deals: DataFrame) -> DataFrame:
    """Investors grouped by backing the same companies, directly or through chains.

    Each investor of a company is linked to the company's smallest investor name, so a
    company with many investors adds links, not pairs of investors, and companies, which
    are many more than investors, take no part in the search for groups.
    """
    backed = deals.filter(F.col("company_name").isNotNull() & F.col("investor").isNotNull())
    pairs = checkpointed(backed.select("investor", "company_name").distinct())
    least = pairs.groupBy("company_name").agg(F.min("investor").alias("least"))
    links = pairs.join(least, "company_name").select("investor", "least").distinct()
    comp = connected_components(links, "investor", "least")
    members = comp.select(F.col("vertex").alias("investor"), F.col("component").alias("syndicate"))
    sizes = members.groupBy("syndicate").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return members.join(sizes, "syndicate").select("investor", "syndicate", "size")


def rename_links(deals: DataFrame) -> DataFrame:
    """(current, former) name pairs from company names that mention a former name."""
    named = deals.filter(F.col("company_name").rlike(_FORMERLY))
    return named.select(
        strip_whitespace(F.regexp_extract("company_name", _FORMERLY, 1)).alias("current"),
        strip_whitespace(F.regexp_extract("company_name", _FORMERLY, 2)).alias("former"),
    ).distinct()


def company_rename_chains(deals: DataFrame) -> DataFrame:
    """Every name in a rename link with its chain (smallest name of its group) and the
    group's size."""
    comp = connected_components(rename_links(deals), "current", "former")
    named = comp.select(F.col("vertex").alias("company_name"), F.col("component").alias("chain"))
    sizes = named.groupBy("chain").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return named.join(sizes, "chain").select("company_name", "chain", "size")
