"""Query jobs over a folder of landed tables.

Each function takes a session and the folder holding the tables (``deal_rows.parquet``,
``landing_batches.parquet``, ...) and returns a lazy DataFrame; nothing is collected.
Jobs that must write (stores, exports, run history) write under the session's scratch
root (``fundsift.session.scratch_root``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsift.functions.dates import parse_deal_date
from fundsift.functions.money import parse_money
from fundsift.functions.text import normalise_text, title_case
from fundsift.functions.hashing import uniform
from fundsift.operators import (
    cleaning, currency, directory, imputation, insights, investor_names, lineage, networks, numbering, profiling, quality, quantiles, sketches, synth,
)
from fundsift.plans import etl, merge, store, text_files, versions, warehouse
from fundsift.session import work_dir
from fundsift.sources import csv_io, headers, tables


NUMBERS = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_deals(tables.deal_rows(spark, data_dir))


def _clean_once(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The deals table, or some of its columns, stored once for jobs that read it in several passes."""
    deals, path = _clean(spark, data_dir).select(*columns or cleaning.CLEAN_COLUMNS), work_dir(spark, "clean-deals")
    deals.write.parquet(path)
    return spark.read.schema(deals.schema).parquet(path)


def _deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(cleaning.normalise_deals(tables.deal_rows(spark, data_dir)))


# -- value-level cleaning of landed lines -------------------------------------------

def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with its text values trimmed of leading and trailing white space."""
    return cleaning.strip_all_text(tables.deal_rows(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with empty, blank and null-token text values made null."""
    return cleaning.null_blank_text(tables.deal_rows(spark, data_dir))


def parse_money_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed amount text beside the number read from it."""
    raw = tables.deal_rows(spark, data_dir)
    return raw.select("batch_id", "line_no", "funding_amount", parse_money("funding_amount").alias("amount"))


def parse_deal_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed date text beside the date read from it, its year and ISO text."""
    raw = tables.deal_rows(spark, data_dir)
    parsed = raw.select("batch_id", "line_no", F.col("date").alias("date_text"), parse_deal_date("date").alias("deal_date"))
    return parsed.select(
        "batch_id", "line_no", "date_text", "deal_date",
        F.year("deal_date").alias("year"), F.date_format("deal_date", "yyyy-MM-dd").alias("iso_date"),
    )


def title_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name-like columns of every landed line, cleaned and title-cased."""
    raw = tables.deal_rows(spark, data_dir)
    return raw.select(
        "batch_id", "line_no",
        *[title_case(normalise_text(c)).alias(c) for c in cleaning.TITLE_CASED_COLUMNS],
    )


# -- the cleaning steps ---------------------------------------------------------------

def clean_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deals table: every landed line typed, normalised, de-duplicated, positive amounts."""
    return _clean(spark, data_dir)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised deal rows, before any amount filter."""
    return _deduplicated(spark, data_dir)


def drop_null_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised deal rows that have an amount."""
    return cleaning.drop_null_amounts(_deduplicated(spark, data_dir))


def keep_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised deal rows with an amount above zero (the deals table)."""
    return cleaning.keep_positive_amounts(cleaning.drop_null_amounts(_deduplicated(spark, data_dir)))


# -- audit ------------------------------------------------------------------------------

def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of the deals table."""
    return quality.missing_values(_clean(spark, data_dir))


def amount_validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, invalid, negative and zero amounts among de-duplicated rows."""
    return quality.amount_validity_counts(_deduplicated(spark, data_dir))


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean and exact median amount of the deals table."""
    return quality.amount_stats(_clean_once(spark, data_dir, "funding_amount"))


def records_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals per non-null sector, ranked by count."""
    return quality.frequency_table(_clean(spark, data_dir), "sector")


def records_per_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals per non-null round, ranked by count."""
    return quality.frequency_table(_clean(spark, data_dir), "round")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit record of the deals table, saved as one JSON document and read back."""
    report = quality.quality_report(_clean_once(spark, data_dir))
    return quality.save_report_json(report, work_dir(spark, "quality-report"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies among landed lines: exact repeats and lines equal once normalised."""
    return profiling.exact_and_normalised_repeats(tables.deal_rows(spark, data_dir))


# -- insights ------------------------------------------------------------------------

def sector_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.sector_funding(_clean(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_companies(_clean(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.yearly_trend(_clean(spark, data_dir))


def round_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.round_distribution(_clean(spark, data_dir))


def top_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_investors(_clean(spark, data_dir))


def city_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.city_hotspots(_clean(spark, data_dir))


def company_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.company_leaderboard(_clean(spark, data_dir))


def sector_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.sector_yearly_trend(_clean(spark, data_dir))


def median_amount_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median deal amount per sector (null sector is a group)."""
    return quantiles.exact_median(_clean(spark, data_dir), "funding_amount", ("sector",))


def deal_lookup_partitioned(
    spark: SparkSession, data_dir: str, sector: str | None = "Fintech", year: int | None = 2021, round_name: str | None = "Seed"
) -> DataFrame:
    """``deal_lookup`` on the deals stored by year: with a year given, only that year's folder is read."""
    path = _new_warehouse(spark, "lookup-store").deals_by_year
    store.write_partitioned_by_year(_clean(spark, data_dir), path)
    stored = store.read_partitioned_by_year(spark, path) if year is None else store.read_year(spark, path, year)
    return insights.deal_lookup(stored, sector, year, round_name)


def deal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals of sector Fintech, year 2021 and round Seed."""
    return insights.deal_lookup(_clean(spark, data_dir))


# -- the whole job and the stored table ---------------------------------------------

def _new_warehouse(spark: SparkSession, label: str) -> store.Warehouse:
    """A warehouse of its own for each run, so that no run touches what an earlier one returned."""
    return store.Warehouse(work_dir(spark, label))


def funding_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole deal job on every landed line; return the stored deals table.

    The run also appends a run record, saves the quality report as JSON and answers the
    six insight queries (see ``plans.etl.run_funding_etl``).
    """
    result = etl.run_funding_etl(spark, tables.deal_rows(spark, data_dir), _new_warehouse(spark, "funding-etl"))
    return result.deals


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines entering the cleaning and removed at each step, counted while the deals
    table is written."""
    path = work_dir(spark, "cleaning-funnel")
    _, funnel = etl.store_clean_deals(tables.deal_rows(spark, data_dir), path)
    return etl.funnel_frame(spark, funnel)


def stored_table_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six insight queries run on the stored deals table, in long form.

    One row per result row: ``query``, ``position`` (1-based, in the query's order) and
    ``result``, the row as JSON.
    """
    result = etl.run_funding_etl(spark, tables.deal_rows(spark, data_dir), _new_warehouse(spark, "funding-etl"))
    parts = []
    for name, answer in result.results.items():
        fields = [F.col(f"c{i}").alias(column) for i, column in enumerate(answer.names)]
        parts.append(answer.rows.select(F.lit(name).alias("query"), F.col("position").cast("int").alias("position"), F.to_json(F.struct(*fields)).alias("result")))
    return reduce(DataFrame.unionByName, parts)


# Questions a caller would put in SQL to the stored deals, under the name companies.
OWN_QUERIES = {
    "sector_investment": "SELECT sector, COUNT(*) AS deals, ROUND(SUM(CAST(funding_amount AS DECIMAL(38, 6))), 2) AS total_funding "
    "FROM companies GROUP BY sector ORDER BY total_funding DESC, sector ASC NULLS LAST",
    "top_funded_companies": "SELECT company_name, ROUND(SUM(CAST(funding_amount AS DECIMAL(38, 6))), 2) AS total_raised "
    "FROM companies GROUP BY company_name ORDER BY total_raised DESC, company_name ASC NULLS LAST LIMIT 15",
}


def own_named_queries(spark: SparkSession, data_dir: str, queries: dict[str, insights.Query] | None = None) -> DataFrame:
    """The caller's own named queries on the stored deals: one row for each cell of each result.

    ``queries`` holds functions or SQL texts over the table ``companies``, by name.
    """
    own = queries or OWN_QUERIES | {"yearly_trend": insights.yearly_trend}
    result = etl.run_funding_etl(spark, tables.deal_rows(spark, data_dir), _new_warehouse(spark, "own-queries"), own)
    parts = []
    for name, answer in result.results.items():
        kinds = dict(answer.rows.dtypes)
        cells = [F.struct(
            F.lit(column).alias("column_name"),
            (F.lit(None) if kinds[f"c{i}"].startswith(NUMBERS) else F.col(f"c{i}")).cast("string").alias("text_value"),
            (F.col(f"c{i}") if kinds[f"c{i}"].startswith(NUMBERS) else F.lit(None)).cast("double").alias("number_value"),
        ) for i, column in enumerate(answer.names)]
        rows = answer.rows.select(F.col("position").cast("int").alias("position"), F.explode(F.array(*cells)).alias("_cell"))
        parts.append(rows.select(F.lit(name).alias("query"), "position", "_cell.*"))
    return reduce(DataFrame.unionByName, parts)


def run_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deals table twice into a fresh warehouse and return the run history."""
    warehouse = store.Warehouse(work_dir(spark, "run-history"))
    raw = tables.deal_rows(spark, data_dir)
    etl.run_funding_etl(spark, raw, warehouse)
    result = etl.run_funding_etl(spark, raw, warehouse)
    return result.run_history


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the declared deals table if absent, then report NOT NULL violations of the
    clean deals against the declared schema."""
    warehouse = _new_warehouse(spark, "declared-store")
    store.create_if_absent(spark, warehouse.deals)
    return store.not_null_report(store.conform(_clean(spark, data_dir)))


def partitioned_deal_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean deals partitioned by year, sorted by sector and round, and read
    the table back."""
    warehouse = _new_warehouse(spark, "partitioned-store")
    store.write_partitioned_by_year(_clean(spark, data_dir), warehouse.deals_by_year)
    return store.read_partitioned_by_year(spark, warehouse.deals_by_year)


# -- landed files in arrival order ------------------------------------------------------

def _rows_and_batches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.deal_rows(spark, data_dir), tables.landing_batches(spark, data_dir)


def rejected_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line the cleaning drops, with its reason and raw values, written to a
    quarantine table and read back."""
    rows, batches = _rows_and_batches(spark, data_dir)
    rejected = lineage.rejected_lines(lineage.line_outcomes(rows, batches), rows)
    path = f"{_new_warehouse(spark, 'quarantine').root}/rejected_lines"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def batch_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines received and removed by each cleaning step, and kept."""
    rows, batches = _rows_and_batches(spark, data_dir)
    return lineage.batch_funnel(lineage.line_outcomes(rows, batches), batches)


def replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that re-deliver deals received in earlier files."""
    rows, batches = _rows_and_batches(spark, data_dir)
    return lineage.replayed_batches(rows, batches)


def late_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: deals reported over a year late, or dated after the file arrived."""
    rows, batches = _rows_and_batches(spark, data_dir)
    return lineage.late_deals(rows, batches)


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's header checked for the columns the deal job requires."""
    return headers.header_check(tables.landing_batches(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines received and the declared column names."""
    rows, batches = _rows_and_batches(spark, data_dir)
    return headers.ingest_summary(rows, batches)


def incremental_deal_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed files into a fresh stored table one arrival year at a time."""
    rows, batches = _rows_and_batches(spark, data_dir)
    return merge.merge_all(spark, work_dir(spark, "incremental-merge"), rows, batches)


# -- profiles ---------------------------------------------------------------------------

def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_column_profile(tables.deal_rows(spark, data_dir))


def amount_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_format_profile(tables.deal_rows(spark, data_dir))


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unparseable_values(tables.deal_rows(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.company_name_variants(tables.deal_rows(spark, data_dir))


def investor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.investor_name_variants(_clean(spark, data_dir))


def near_duplicate_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.near_duplicate_deals(_clean(spark, data_dir))


# -- reference lists -----------------------------------------------------------------------

def unlisted_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.unlisted_companies(_clean(spark, data_dir), tables.company_directory(spark, data_dir))


def sector_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.sector_mismatches(_clean(spark, data_dir), tables.company_directory(spark, data_dir))


def amount_outside_round_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.amount_outside_round_range(_clean(spark, data_dir), tables.round_ranges(spark, data_dir))


# -- approximate statistics ------------------------------------------------------------------

def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_quantiles(_clean(spark, data_dir), "funding_amount", ("round",),
                                     (0.25, 0.5, 0.75, 0.9), ("p25", "p50", "p75", "p90"))


def approx_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_median(_clean(spark, data_dir), "funding_amount")


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    deals = _clean(spark, data_dir).filter(F.col("company_name").isNotNull() & F.col("year").isNotNull())
    return sketches.approx_distinct(deals, "company_name", ("sector", "year"))


def approx_top_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(_clean_once(spark, data_dir, "investor"), "investor", 0.005)


# -- ids, order, graphs, imputation ---------------------------------------------------------------

def surrogate_deal_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean deal with a dense id 1..n, ordered by the deal's values (repeatable)."""
    deals = _clean(spark, data_dir)
    return numbering.number_rows(deals, list(cleaning.CLEAN_COLUMNS), "id")


def investor_syndicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.investor_syndicates(_clean(spark, data_dir))


def company_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.company_rename_chains(_clean(spark, data_dir))


def sector_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputation.impute_sectors(_clean_once(spark, data_dir), tables.company_directory(spark, data_dir))


# -- generated and damaged data -------------------------------------------------------------------

def generate_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.generate_deals(tables.company_directory(spark, data_dir), tables.investors(spark, data_dir),
                                tables.round_ranges(spark, data_dir))


def render_messy_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.render_messy_amounts(_clean(spark, data_dir))


def inject_blank_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.inject_blank_amounts(tables.deal_rows(spark, data_dir))


def inject_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.inject_duplicate_rows(tables.deal_rows(spark, data_dir))


def inject_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.inject_negative_amounts(tables.deal_rows(spark, data_dir))


def inject_zero_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.inject_zero_amounts(tables.deal_rows(spark, data_dir))


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.shuffle_rows(tables.deal_rows(spark, data_dir))


def sample_deal_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dirty sample deal file: generated deals with messy amounts, blanks, copies,
    negatives and zeros, shuffled, written as headed CSV and read back as text."""
    deals = synth.generate_deals(tables.company_directory(spark, data_dir), tables.investors(spark, data_dir),
                                 tables.round_ranges(spark, data_dir))
    keys = ("company_name", "deal_no")
    numbered = deals.withColumn("deal_no", F.xxhash64(*deals.columns))
    styled = numbered.withColumn("_style", F.element_at(
        F.array(*[F.lit(s) for s in synth.AMOUNT_STYLES]),
        (F.floor(uniform(42, "style", *keys) * 4) + 1).cast("int"),
    ))
    lines = styled.select(
        "company_name", "sector", "city",
        synth.render_amount(F.col("funding_amount"), F.col("_style")).alias("funding_amount"),
        "round", "investor", F.date_format("date", "yyyy-MM-dd").alias("date"), "country", "deal_no",
    )
    lines = synth.inject_blank_amounts(lines, keys=keys)
    lines = synth.inject_duplicate_rows(lines, keys=keys)
    lines = synth.inject_negative_amounts(lines, keys=keys)
    lines = synth.inject_zero_amounts(lines, keys=keys)
    shuffled = synth.shuffle_rows(lines.drop("deal_no"))
    path = work_dir(spark, "sample-deals")
    ordered = shuffled.repartitionByRange("position").sortWithinPartitions("position")
    csv_io.write_csv(ordered, path)
    return csv_io.read_csv_text(spark, path)


def clean_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean deals as headed CSV and read them back with their types."""
    path = f"{_new_warehouse(spark, 'csv-export').root}/deals_csv"
    csv_io.export_deals_csv(_clean(spark, data_dir), path)
    return csv_io.read_deals_csv(spark, path)


# -- names, places, and tables that change after loading --------------------------------

def city_country_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines whose city and country look swapped, judged by the company directory."""
    return directory.city_country_swaps(tables.deal_rows(spark, data_dir), tables.company_directory(spark, data_dir))


def investor_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals per known investor over all its spellings; the map of spellings is stored."""
    spellings = investor_names.spelling_map(_clean(spark, data_dir), tables.investors(spark, data_dir))
    return investor_names.deals_per_investor(store.overwrite_table(spellings, work_dir(spark, "investor-spellings")))


def usd_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean deals with their currency and their amount in dollars."""
    return currency.usd_deals(tables.deal_rows(spark, data_dir))


def deal_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deals with ids for their companies and investors, whose tables are stored next to them."""
    deals = usd_deals(spark, data_dir).select(
        "company_name", "investor", "sector", "city", "country", "round", "date", "year", "currency", "funding_amount", "amount_usd"
    )
    return warehouse.load_warehouse(
        deals, tables.company_directory(spark, data_dir), tables.investors(spark, data_dir), work_dir(spark, "deal-warehouse")
    )


def mixed_header_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deals of raw text files, each line read by the header of its own file."""
    lines = tables.read_table(spark, data_dir, "raw_file_lines")
    return text_files.load_text_files(lines, _new_warehouse(spark, "text-files"))


def raw_csv_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole deal job on raw text files, extra columns included; return the missing values of the stored table."""
    lines = tables.read_table(spark, data_dir, "raw_file_lines")
    result = text_files.run_text_file_etl(lines, _new_warehouse(spark, "text-file-etl"))
    counts = quality.missing_values(result.deals).withColumnRenamed("nulls", "missing")
    return counts.select("column_name", F.lit(result.funnel["rows_out"]).cast("bigint").alias("rows"), "missing")


def company_funding_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each company raised on each deal date, and in total so far."""
    return insights.company_funding_timeline(_clean(spark, data_dir))


def corrected_deal_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every deal, with the number of versions reported."""
    rows, batches = tables.deal_rows(spark, data_dir), tables.landing_batches(spark, data_dir)
    return versions.store_corrected(rows, batches, _new_warehouse(spark, "corrected-deals"))


def withdraw_landed_file(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The stored deals after one file, by default the first to arrive, has been taken back."""
    warehouse = _new_warehouse(spark, "withdrawn-file")
    versions.load_files(spark, tables.deal_rows(spark, data_dir), warehouse)
    if batch_id is None:
        first = tables.landing_batches(spark, data_dir).orderBy(F.asc_nulls_last("arrived_at"), F.asc_nulls_last("batch_id")).first()
        if first is None:
            return store.stored_table(spark, warehouse.deals, cleaning.CLEAN_SCHEMA)
        batch_id = first["batch_id"]
    return versions.withdraw_file(spark, batch_id, warehouse)


def insight_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector results saved by one load for each year of arrivals, and what each load added."""
    rows, batches = tables.deal_rows(spark, data_dir), tables.landing_batches(spark, data_dir)
    return versions.yearly_runs(rows, batches, _new_warehouse(spark, "yearly-runs"))
