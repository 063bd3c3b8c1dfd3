"""Grouped summaries, trends and top-k reports over the deals table.

Every summary is a partial-then-final hash aggregate; top-k reports are ``orderBy`` +
``limit``, which Spark runs as a per-partition top-k merged on one task (only k rows per
partition move).  Money columns follow the money rule (``functions.money``).  Ties in a
top-k are broken by the group keys ascending with nulls last, so results are stable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundsift.functions.money import money, money_avg, money_millions, money_round, money_sum

AMOUNT = "funding_amount"


def sector_funding(deals: DataFrame) -> DataFrame:
    """Deals, total and average funding per sector, largest total first; a null sector is a group."""
    return (
        deals.groupBy("sector")
        .agg(F.count(F.lit(1)).alias("deals"), money_sum(AMOUNT).alias("total_funding"), money_avg(AMOUNT).alias("avg_funding"))
        .orderBy(F.desc("total_funding"), F.asc_nulls_last("sector"))
    )


def top_companies(deals: DataFrame, k: int = 15) -> DataFrame:
    """The k (company_name, sector) pairs with the largest total raised."""
    return (
        deals.groupBy("company_name", "sector")
        .agg(money_sum(AMOUNT).alias("total_raised"))
        .orderBy(F.desc("total_raised"), F.asc_nulls_last("company_name"), F.asc_nulls_last("sector"))
        .limit(k)
    )


def company_leaderboard(deals: DataFrame, k: int = 10) -> DataFrame:
    """The first k rows of ``top_companies`` numbered from 1.

    The window runs over the k rows left after the top-k, never over the table.
    """
    top = top_companies(deals, k)
    order = Window.orderBy(F.desc("total_raised"), F.asc_nulls_last("company_name"), F.asc_nulls_last("sector"))
    return top.select(F.row_number().over(order).alias("rank"), "company_name", "sector", "total_raised")


def yearly_trend(deals: DataFrame) -> DataFrame:
    """Deal count and total in millions per deal year, oldest first; years without deals are absent."""
    return (
        deals.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("deals"), money_millions(AMOUNT).alias("total_usd_m"))
        .orderBy("year")
    )


def sector_yearly_trend(deals: DataFrame) -> DataFrame:
    """Deals and total funding per (sector, year); a null sector is a group, null years are left out."""
    return (
        deals.filter(F.col("year").isNotNull())
        .groupBy("sector", "year")
        .agg(F.count(F.lit(1)).alias("deals"), money_sum(AMOUNT).alias("total_funding"))
        .orderBy(F.asc_nulls_last("sector"), "year")
    )


def company_funding_timeline(deals: DataFrame) -> DataFrame:
    """Per company and deal date: deals, what they raised, the total so far and days since the date before.

    Deals are summed by date first, so the window holds a row for each date, not each deal.
    """
    dated = deals.filter(F.col("company_name").isNotNull() & F.col("date").isNotNull())
    daily = dated.groupBy("company_name", "date").agg(F.count(F.lit(1)).alias("deals"), F.sum(money(AMOUNT)).alias("_raised"))
    company = Window.partitionBy("company_name").orderBy("date")
    return daily.select(
        "company_name", "date", "deals", money_round(F.col("_raised")).alias("raised"),
        money_round(F.sum("_raised").over(company)).alias("raised_to_date"),
        F.datediff("date", F.lag("date").over(company)).alias("days_since_previous"),
    )


def round_distribution(deals: DataFrame) -> DataFrame:
    """Deal count and average funding per round, largest average first; a null round is a group."""
    return (
        deals.groupBy("round")
        .agg(F.count(F.lit(1)).alias("deals"), money_avg(AMOUNT).alias("avg_funding"))
        .orderBy(F.desc("avg_funding"), F.asc_nulls_last("round"))
    )


def top_investors(deals: DataFrame, k: int = 10) -> DataFrame:
    """The k investors on the most deals (not the most money), with the total they deployed."""
    return (
        deals.filter(F.col("investor").isNotNull())
        .groupBy("investor")
        .agg(F.count(F.lit(1)).alias("deals"), money_sum(AMOUNT).alias("total_deployed"))
        .orderBy(F.desc("deals"), F.asc("investor"))
        .limit(k)
    )


def city_hotspots(deals: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the most deals."""
    return (
        deals.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("deals"))
        .orderBy(F.desc("deals"), F.asc("city"))
        .limit(k)
    )


def frequency_table(deals: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of ``column``, largest first, ranked 1, 2, ...

    Ties rank by value ascending.  The ranking window sees one row per distinct value,
    so it suits low-cardinality columns such as sector and round.
    """
    counts = deals.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("records"))
    order = Window.orderBy(F.desc("records"), F.asc(column))
    return counts.select(column, "records", F.row_number().over(order).alias("rank"))


def deal_lookup(deals: DataFrame, sector: str | None = "Fintech", year: int | None = 2021,
                round_name: str | None = "Seed") -> DataFrame:
    """Deals of one sector, year and round, compared exactly as stored; a null
    parameter matches every row.  On a table stored partitioned by year, the year
    filter prunes partitions."""
    out = deals
    if sector is not None:
        out = out.filter(F.col("sector") == F.lit(sector))
    if year is not None:
        out = out.filter(F.col("year") == F.lit(year))
    if round_name is not None:
        out = out.filter(F.col("round") == F.lit(round_name))
    return out


# The named insight queries answered after every load, in reporting order.
INSIGHT_QUERIES = {
    "sector_funding": sector_funding,
    "top_companies": top_companies,
    "yearly_trend": yearly_trend,
    "round_distribution": round_distribution,
    "top_investors": top_investors,
    "city_hotspots": city_hotspots,
}


# A function of the deals table, or SQL over it under the name ``companies``.
Query = Callable[[DataFrame], DataFrame] | str


def run_insights(deals: DataFrame, queries: dict[str, Query] = INSIGHT_QUERIES) -> dict[str, DataFrame]:
    """Every named query over ``deals``, left lazy, by name.  A view of the caller's named ``companies`` stays as it was."""
    spark = deals.sparkSession
    before = spark.table("companies") if any(t.name == "companies" and t.isTemporary for t in spark.catalog.listTables()) else None
    deals.createOrReplaceTempView("companies")
    try:
        return {name: spark.sql(query) if isinstance(query, str) else query(deals) for name, query in queries.items()}
    finally:
        if before is None:
            spark.catalog.dropTempView("companies")
        else:
            before.createOrReplaceTempView("companies")
