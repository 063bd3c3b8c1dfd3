"""Loading deal files that are kept as raw text lines, with headers that differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.operators.cleaning import CLEAN_COLUMNS, clean_deals
from fundsift.plans.etl import EtlResult, run_funding_etl
from fundsift.plans.store import Warehouse, overwrite_table
from fundsift.session import checkpointed
from fundsift.sources.headers import KNOWN_COLUMNS
from fundsift.sources.raw_lines import file_headers, named_values, split_lines
from fundsift.sources.tables import DEAL_TEXT_COLUMNS


def read_text_files(lines: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The named values of text files' deal lines, and the headers they were read by.

    ``lines`` has ``file_id``, ``line_no`` (1 is the header) and ``text``.  Every header is
    checked before its lines are used: files that lack a required column are listed in
    ``warehouse.rejected_files``.  Lines that can't be read go to ``warehouse.unread_lines``.
    """
    headers = checkpointed(file_headers(lines))
    rejected = headers.filter(F.size("missing_columns") > 0).select("file_id", "missing_columns")
    overwrite_table(rejected, warehouse.rejected_files)
    split = split_lines(lines, headers)
    overwrite_table(split.filter(~F.col("readable")).select("file_id", "line_no", "text").distinct(), warehouse.unread_lines)
    return named_values(split.filter("readable")), headers.filter(F.size("missing_columns") == 0)


def load_text_files(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the clean deals of text files (see ``read_text_files``), and return them as stored.

    ``extra`` maps the columns that the deals table doesn't know to their values; deals that
    differ in it are different deals.
    """
    values, _ = read_text_files(lines, warehouse)
    deals = clean_deals(values, extra=("extra",))
    return overwrite_table(deals.select(*CLEAN_COLUMNS, F.map_from_entries("extra").alias("extra")), warehouse.deals)


def run_text_file_etl(lines: DataFrame, warehouse: Warehouse) -> EtlResult:
    """The whole deal job on text files (see ``read_text_files``).

    Every other column that an accepted header names is stored too, as text, except ``year`` and
    columns without a name.
    """
    values, headers = read_text_files(lines, warehouse)
    named = headers.select(F.explode("names").alias("name")).distinct().orderBy("name").collect()
    extra = tuple(r["name"] for r in named if r["name"] not in (*KNOWN_COLUMNS, "year", ""))
    found = values.withColumn("extra", F.map_from_entries("extra"))
    rows = found.select(*DEAL_TEXT_COLUMNS, *[F.try_element_at("extra", F.lit(name)).alias(name) for name in extra])
    return run_funding_etl(lines.sparkSession, rows, warehouse, extra=extra)
