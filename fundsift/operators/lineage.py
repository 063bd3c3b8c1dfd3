"""Which landed line each deal came from, in file-arrival order.

Lines are ordered by their file's arrival, then batch_id, then line number.  A line is
a duplicate when an earlier line normalises to the same deal.  Instead of ranking every
line inside its deal (a window that would put a deal repeated a million times into one
task), each deal's first line is found with a partial aggregate (``min`` of the order
key), and lines are matched back to it on (batch_id, line_no), a key that is unique per
distinct line.  Identical lines read twice are collapsed first, with their count kept.
Lines are cleaned once; after that a digest stands for the deal, so only narrow rows are
grouped and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundsift.operators.cleaning import CLEAN_COLUMNS, normalise_deals
from fundsift.session import checkpointed
from fundsift.sources.tables import DEAL_TEXT_COLUMNS

# Latest representable arrival, used to order lines of unknown files last.
_NEVER = "9999-12-31 23:59:59"

REASONS = ("duplicate", "null_amount", "non_positive_amount")


def file_arrivals(batches: DataFrame) -> DataFrame:
    """(batch_id, arrived_at) of every landed file."""
    return batches.select("batch_id", "arrived_at")


def distinct_lines(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per distinct landed line with ``copies`` (times read) and ``arrived_at``.

    Rows equal in (batch_id, line_no) are copies of one line, so they collapse with a
    partial aggregate; file arrival times come from a size-checked broadcast.
    """
    lines = rows.groupBy("batch_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in DEAL_TEXT_COLUMNS]
    )
    arrivals = file_arrivals(batches)
    return lines.join(arrivals, "batch_id", "left")


def line_order() -> F.Column:
    """Sorts lines by their file's arrival, then file, then line number."""
    arrived = F.coalesce(F.col("arrived_at"), F.lit(_NEVER).cast("timestamp"))
    return F.struct(arrived.alias("a"), F.col("batch_id").alias("b"), F.col("line_no").alias("l"))


def line_outcomes(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Every distinct landed line with what the cleaning does to it.

    Columns: batch_id, line_no, arrived_at, copies, ``first`` (the line is its deal's earliest
    line) and ``outcome`` of its first copy: ``kept``, ``null_amount``, ``non_positive_amount``
    or ``duplicate`` (when another line came first).  Further copies are duplicates.
    """
    normalised = normalise_deals(distinct_lines(rows, batches), keep=("batch_id", "line_no", "arrived_at", "copies"))
    amount = F.col("funding_amount")
    fate = F.when(amount.isNull(), F.lit("null_amount")).when(amount <= 0, F.lit("non_positive_amount")).otherwise(F.lit("kept"))
    digest = F.unhex(F.md5(F.to_json(F.struct(*CLEAN_COLUMNS)))).alias("deal")
    lines = checkpointed(normalised.select("batch_id", "line_no", "arrived_at", "copies", digest, fate.alias("fate")))
    firsts = lines.groupBy("deal").agg(F.min(line_order()).alias("_f"))
    firsts = firsts.select(F.col("_f.b").alias("batch_id"), F.col("_f.l").alias("line_no"), F.lit(True).alias("first"))
    marked = lines.join(firsts, ["batch_id", "line_no"], "left").withColumn("first", F.coalesce("first", F.lit(False)))
    outcome = F.when(F.col("first"), F.col("fate")).otherwise(F.lit("duplicate"))
    return marked.select("batch_id", "line_no", "arrived_at", "copies", "first", outcome.alias("outcome"))


def rejected_lines(outcomes: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per rejected landed line (repeats included) with its reason and its raw values in ``rows``."""
    dup_copies = F.when(F.col("first"), F.col("copies") - 1).otherwise(F.col("copies"))
    reasons = F.concat(
        F.array_repeat(F.lit("duplicate"), dup_copies.cast("int")),
        F.when(F.col("first") & (F.col("outcome") != "kept"), F.array(F.col("outcome"))).otherwise(F.array().cast("array<string>")),
    )
    rejected = outcomes.select("batch_id", "line_no", reasons.alias("reasons")).filter(F.size("reasons") > 0)
    # Copies of a line are equal, so any of them has its values.
    values = rows.join(rejected, ["batch_id", "line_no"]).groupBy("batch_id", "line_no").agg(
        F.first("reasons").alias("reasons"), *[F.first(c).alias(c) for c in DEAL_TEXT_COLUMNS]
    )
    return values.select("batch_id", "line_no", F.explode("reasons").alias("reason"), *DEAL_TEXT_COLUMNS)


def batch_funnel(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """Per landed file: lines, duplicates, null amounts, non-positive amounts and kept."""
    first = F.col("first")
    per_batch = outcomes.groupBy("batch_id").agg(
        F.sum("copies").alias("lines"),
        F.sum(F.when(first, F.col("copies") - 1).otherwise(F.col("copies"))).alias("duplicates"),
        F.count_if(first & (F.col("outcome") == "null_amount")).alias("null_amounts"),
        F.count_if(first & (F.col("outcome") == "non_positive_amount")).alias("non_positive"),
        F.count_if(first & (F.col("outcome") == "kept")).alias("kept"),
    )
    out = batches.select("batch_id").join(per_batch, "batch_id", "left")
    return out.select("batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("lines", "duplicates", "null_amounts", "non_positive", "kept")])


def replayed_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Per landed file: lines, lines whose deal already arrived in an earlier file, and
    whether every line was seen before.

    Each deal's first file is found with two partial aggregates: lines per (deal, file),
    then the minimum (file order, lines) per deal; no per-line join is needed.
    """
    arrivals = file_arrivals(batches)
    normalised = normalise_deals(rows.join(arrivals, "batch_id", "left"), keep=("batch_id", "arrived_at"))
    file_order = F.struct(F.coalesce(F.col("arrived_at"), F.lit(_NEVER).cast("timestamp")).alias("a"), F.col("batch_id").alias("b"))
    per_file = normalised.groupBy(*CLEAN_COLUMNS, file_order.alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    first_file = per_file.groupBy(*CLEAN_COLUMNS).agg(F.min(F.struct("_file", "_n")).alias("_first"))
    fresh = first_file.groupBy(F.col("_first._file.b").alias("batch_id")).agg(F.sum("_first._n").alias("_fresh"))
    totals = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_lines"))
    out = batches.select("batch_id").join(totals, "batch_id", "left").join(fresh, "batch_id", "left")
    lines = F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint")
    seen = (lines - F.coalesce(F.col("_fresh"), F.lit(0))).cast("bigint")
    return out.select("batch_id", lines.alias("lines"), seen.alias("seen_before"),
                      ((lines > 0) & (seen == lines)).alias("fully_replayed"))


def late_deals(rows: DataFrame, batches: DataFrame, late_after_days: int = 365) -> DataFrame:
    """Per landed file: lines with a readable date, deals dated over a year before the
    file arrived, deals dated after it arrived, and the largest lag in days.

    Lines are first counted per (file, deal date), so only distinct dates meet the
    file arrival times.
    """
    from fundsift.functions.dates import parse_deal_date

    dated = rows.select("batch_id", parse_deal_date("date").alias("deal_date")).filter(F.col("deal_date").isNotNull())
    per_date = dated.groupBy("batch_id", "deal_date").agg(F.count(F.lit(1)).alias("_n"))
    arrivals = file_arrivals(batches)
    lagged = per_date.join(arrivals, "batch_id").withColumn("lag", F.datediff(F.to_date("arrived_at"), F.col("deal_date")))
    per_batch = lagged.groupBy("batch_id").agg(
        F.sum("_n").alias("dated_lines"),
        F.sum(F.when(F.col("lag") > late_after_days, F.col("_n")).otherwise(0)).alias("late_lines"),
        F.sum(F.when(F.col("lag") < 0, F.col("_n")).otherwise(0)).alias("future_lines"),
        F.max("lag").alias("max_lag_days"),
    )
    out = batches.select("batch_id").join(per_batch, "batch_id", "left")
    return out.select(
        "batch_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("dated_lines", "late_lines", "future_lines")],
        F.col("max_lag_days").cast("int").alias("max_lag_days"),
    )
