"""Deal files kept as raw text lines, where every file has a header of its own.

A line's comma-separated fields may be double-quoted, with ``""`` for a quote inside.  Each
field goes to the column that the header of its own file names, so files may order their
columns as they like, lack some or add others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsift.functions.text import normalise_text, strip_whitespace
from fundsift.sources.headers import KNOWN_COLUMNS, REQUIRED_COLUMNS
from fundsift.sources.tables import DEAL_TEXT_COLUMNS

# A field and the comma before it; a comma is put before the first one too.
FIELD = r',(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def is_readable(line: Column) -> Column:
    """Whether the whole line splits into fields: it does unless a quote is left open."""
    return F.concat(F.lit(","), line).rlike(rf"\A(?:{FIELD})++\z")


def fields_of(line: Column) -> Column:
    """The fields of a line, without the quotes around them."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(0))
    quoted = lambda f: F.replace(f.substr(F.lit(3), F.length(f) - 3), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(f.startswith(',"'), quoted(f)).otherwise(f.substr(F.lit(2), F.length(f))))


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: the column ``names`` of its first line, and the required ones that are missing.

    A file without a readable first line has no names.
    """
    header = F.regexp_replace(F.min(F.when(F.col("line_no") == 1, F.col("text"))), "^\ufeff", "")
    headers = lines.groupBy("file_id").agg(header.alias("header"))
    names = F.when(is_readable(F.col("header")), F.transform(fields_of(F.col("header")), strip_whitespace))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return headers.select("file_id", F.coalesce(names, F.array().cast("array<string>")).alias("names")).withColumn(
        "missing_columns", F.filter(required, lambda c: ~F.array_contains("names", c))
    )


def split_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """The deal lines of the files that have all required columns: ``file_id``, ``line_no``,
    ``text``, ``names``, ``fields`` and ``readable``.

    A line is readable if it has no open quote and no more fields than its header.  Blank
    lines are left out.
    """
    accepted = headers.filter(F.size("missing_columns") == 0).select("file_id", "names")
    deals = lines.filter((F.col("line_no") != 1) & (strip_whitespace("text") != "")).join(accepted, "file_id")
    split = deals.select("file_id", "line_no", "text", "names", fields_of(F.col("text")).alias("fields"))
    return split.withColumn("readable", is_readable(F.col("text")) & (F.size("fields") <= F.size("names")))


def named_values(split: DataFrame) -> DataFrame:
    """The eight deal columns as text, and ``extra``: name and value of every other field, by name.

    Fields that a line or its header lacks are null.  Missing values are left out of ``extra``.
    If a header repeats a name, its first field counts.
    """
    known = F.array(*[F.lit(c) for c in KNOWN_COLUMNS])
    value = lambda name: F.get("fields", F.array_position("names", name).cast("int") - 1)
    others = F.transform(
        F.array_except("names", known), lambda name: F.struct(name.alias("key"), normalise_text(value(name)).alias("value"))
    )
    return split.select(
        *[value(F.lit(c)).alias(c) for c in DEAL_TEXT_COLUMNS],
        F.array_sort(F.filter(others, lambda e: e["value"].isNotNull())).alias("extra"),
    )
