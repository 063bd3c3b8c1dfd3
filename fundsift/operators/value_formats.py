"""Dates and amounts whose meaning depends on who typed them, such as 09/08/2021 and 1.234.

Each value is read in both ways that are in use.  Values that only one way allows show what their
feed means, and decide how its other values are read.  Where they don't agree, nothing is guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundsift.functions.dates import read_deal_date
from fundsift.functions.money import bound_amount
from fundsift.functions.text import WHITESPACE, normalise_text

SLASHED = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Whole digits: plain, grouped in threes, or in twos before the last three.
_WHOLE = r"[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+|[0-9]{1,2}(?:,[0-9]{2})*,[0-9]{3}"
_AMOUNT = rf"^[+-]?(?:(?:{_WHOLE})(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# A reading is taken for a feed if at least this percentage of its clear values call for it.
AGREED_PERCENT = 90


def amount_with_point(text: Column) -> Column:
    """An amount whose decimal mark is the point, and whose commas group digits; null if it can't be read so."""
    return bound_amount(F.when(text.rlike(_AMOUNT), F.translate(text, ",", "").try_cast("double")))


def readings(rows: DataFrame) -> DataFrame:
    """``batch_id`` and ``line_no`` of each line, and its date and amount in both readings."""
    texts = rows.select(
        "batch_id", "line_no", normalise_text("date").alias("date"),
        F.translate(normalise_text("funding_amount"), "$₹€" + WHITESPACE, "").alias("amount"),
    )
    slashed = lambda pattern: F.when(F.col("date").rlike(SLASHED), F.try_to_date("date", pattern))
    clear = read_deal_date("date")
    return texts.select(
        "batch_id", "line_no",
        F.coalesce(clear, slashed("d/M/yyyy")).alias("day_first"), F.coalesce(clear, slashed("M/d/yyyy")).alias("month_first"),
        amount_with_point(F.col("amount")).alias("point"), amount_with_point(F.translate("amount", ".,", ",.")).alias("comma"),
    )


def with_feed(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines with ``format_key``, the feed they come from; a file without a feed is one of its own."""
    feeds = batches.select("batch_id", "feed")
    key = F.coalesce(F.concat(F.lit("feed "), F.col("feed")), F.concat(F.lit("file "), F.col("batch_id").cast("string")))
    return lines.join(feeds, "batch_id", "left").withColumn("format_key", key)


def feed_formats(lines: DataFrame) -> DataFrame:
    """The date order and the decimal mark of each feed; null where its clear values are too few or don't agree."""
    pairs = {"date_order": ("day_first", "month_first"), "decimal_mark": ("point", "comma")}
    only = lambda one, other: F.count_if(F.col(one).isNotNull() & F.col(other).isNull())
    counts = [only(a, b).alias(a) for pair in pairs.values() for a, b in (pair, pair[::-1])]
    found = lines.groupBy("format_key").agg(F.first("feed").alias("feed"), F.min("batch_id").alias("batch_id"), *counts)

    def agreed(one: str, other: str) -> Column:
        enough = lambda c: (F.col(c) > 0) & (100 * F.col(c) >= AGREED_PERCENT * (F.col(one) + F.col(other)))
        return F.when(enough(one), one).when(enough(other), other)

    own_file = F.when(F.col("feed").isNull(), F.col("batch_id")).alias("batch_id")
    return found.select("format_key", "feed", own_file, *[agreed(*pair).alias(name) for name, pair in pairs.items()])


def read_by_format(lines: DataFrame, formats: DataFrame) -> DataFrame:
    """Every line with ``deal_date`` and ``amount`` as its feed means them, and whether each stays ambiguous."""

    def chosen(one: str, other: str, by: str) -> tuple[Column, Column]:
        a, b = F.col(one), F.col(other)
        open_ = F.coalesce(a != b, F.lit(False))
        value = F.when(~open_, F.coalesce(a, b)).when(F.col(by) == one, a).when(F.col(by) == other, b)
        return value, open_ & F.col(by).isNull()

    date, date_open = chosen("day_first", "month_first", "date_order")
    amount, amount_open = chosen("point", "comma", "decimal_mark")
    return lines.join(formats.select("format_key", "date_order", "decimal_mark"), "format_key").select(
        "batch_id", "line_no", date.alias("deal_date"), amount.alias("amount"),
        date_open.alias("date_ambiguous"), amount_open.alias("amount_ambiguous"), "feed",
    )
