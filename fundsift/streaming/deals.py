"""Streaming deal jobs: landed files are processed in arrival order.

The landing folder holds one Parquet file per landed deal file (the ``deal_rows``
columns).  The file source takes files in modification-time order.  A file that lands
alone is a micro-batch of its own; after a pause, the files that wait are taken together,
up to ``WAITING_BYTES``, because every micro-batch has a fixed cost.  Every job keeps its
progress in a checkpoint folder; stopping it and starting it again on the same checkpoint
resumes where it stopped, without losing or repeating deals.  Runs use ``availableNow``
triggers: process what has landed, then stop.

De-duplication across files keeps a digest of every distinct deal in Spark's streaming
state, which is spread over the shuffle partitions and held in RocksDB, on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fundsift.functions.money import MONEY, exact_mean, money
from fundsift.operators.cleaning import CLEAN_COLUMNS, CLEAN_SCHEMA, normalise_deals
from fundsift.plans.store import path_exists, read_or_empty
from fundsift.session import checkpointed

LANDED_LINE_SCHEMA = (
    "batch_id bigint, line_no int, company_name string, sector string, city string, funding_amount string, "
    "round string, investor string, date string, country string"
)

# Waiting files that one micro-batch takes together.
WAITING_BYTES = 256 << 20

# State is held in RocksDB.  Each micro-batch stores only what it changed there, and doesn't look a deal up again to count it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing folder as a stream of lines, in the order in which the files landed."""
    return (
        spark.readStream.schema(LANDED_LINE_SCHEMA)
        .option("maxBytesPerTrigger", WAITING_BYTES)
        .option("latestFirst", "false")
        # A file that keeps an old modification time is still new here.
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def deal_digest() -> Column:
    """Stands for a deal in the state: equal for deals that are equal in all nine columns, nulls too."""
    return F.unhex(F.md5(F.to_json(F.struct(*CLEAN_COLUMNS))))


def new_deals(lines: DataFrame) -> DataFrame:
    """Normalised deals with a positive amount, each deal once across the whole stream."""
    deals = normalise_deals(lines).filter(F.col("funding_amount") > 0)
    return deals.withColumn("_deal", deal_digest()).dropDuplicates(["_deal"]).drop("_deal")


def state_parts(spark: SparkSession) -> int:
    """How many parts a new job's state gets: two for each core, as each costs time in every micro-batch."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


def _run(spark: SparkSession, writer: DataStreamWriter, table_dir: str | None = None) -> None:
    """Process what has landed.  A query keeps the state settings that were made when it started."""
    settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(state_parts(spark))}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = writer.trigger(availableNow=True).start(table_dir)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- append every new deal to the stored table ------------------------------------------

def ingest_deals(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Append every deal not seen before to the Parquet table at ``table_dir``.

    The file sink commits each micro-batch with its checkpoint, so a restarted run
    writes each deal exactly once; written deals are never changed.
    """
    writer = (
        new_deals(landed_lines(spark, landing_dir)).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    _run(spark, writer, table_dir)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The deals appended so far (only committed micro-batches are read)."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return spark.read.schema(CLEAN_SCHEMA).parquet(table_dir).select(*CLEAN_COLUMNS)


# -- running totals per sector -----------------------------------------------------------

def run_sector_totals(spark: SparkSession, landing_dir: str, totals_dir: str, checkpoint_dir: str) -> None:
    """Keep per-sector deal counts and exact funding sums up to date as files arrive.

    The aggregation state lives in the checkpoint; after each micro-batch the full (small)
    per-sector table replaces ``totals_dir``, so a replayed micro-batch rewrites the
    same snapshot.
    """
    totals = new_deals(landed_lines(spark, landing_dir)).groupBy("sector").agg(
        F.count(F.lit(1)).alias("deals"), F.sum(money("funding_amount")).alias("funding_sum")
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_dir)

    _run(spark, totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir))


def read_sector_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Latest totals: sector, deals, total_funding and avg_funding (money rule)."""
    snap = read_or_empty(spark, totals_dir, f"sector string, deals bigint, funding_sum decimal(38,6)")
    return snap.select(
        "sector", F.col("deals").cast("bigint"),
        F.round("funding_sum", 2).cast("double").alias("total_funding"),
        exact_mean(F.col("funding_sum"), F.col("deals")).alias("avg_funding"),
    )


# -- score each file as it arrives ---------------------------------------------------------

def file_quality(lines: DataFrame) -> DataFrame:
    """Per landed file, from its own lines only: duplicates within the file, missing and
    non-positive amounts and missing dates among its distinct deals, issues, score, status."""
    normalised = normalise_deals(lines, keep=("batch_id",))
    per_deal = normalised.groupBy("batch_id", *CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    a = F.col("funding_amount")
    per_file = per_deal.groupBy("batch_id").agg(
        F.sum("_copies").cast("bigint").alias("lines"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("duplicates"),
        F.count_if(a.isNull()).cast("bigint").alias("null_amounts"),
        F.count_if(a <= 0).cast("bigint").alias("non_positive"),
        F.count_if(F.col("date").isNull()).cast("bigint").alias("date_nulls"),
    )
    return with_score(per_file)


def with_score(per_file: DataFrame) -> DataFrame:
    issues = F.col("duplicates") + F.col("null_amounts") + F.col("non_positive") + F.col("date_nulls")
    scored = per_file.withColumn("issues", issues.cast("bigint"))
    return scored.select(
        "batch_id", "lines", "duplicates", "null_amounts", "non_positive", "date_nulls", "issues",
        F.greatest(F.lit(0), F.lit(100) - F.col("issues")).cast("bigint").alias("quality_score"),
        F.when(F.col("issues") == 0, F.lit("PASS")).otherwise(F.lit("WARN")).alias("status"),
    )


def run_file_quality(spark: SparkSession, landing_dir: str, scores_dir: str, checkpoint_dir: str) -> None:
    """Score each landed file when it arrives; each micro-batch writes its own folder."""

    def score(batch: DataFrame, epoch_id: int) -> None:
        file_quality(batch).write.mode("overwrite").parquet(f"{scores_dir}/epoch={epoch_id}")

    _run(spark, landed_lines(spark, landing_dir).writeStream.foreachBatch(score).option("checkpointLocation", checkpoint_dir))


SCORE_SCHEMA = (
    "batch_id bigint, lines bigint, duplicates bigint, null_amounts bigint, non_positive bigint, "
    "date_nulls bigint, issues bigint, quality_score bigint, status string"
)


def read_file_quality(spark: SparkSession, scores_dir: str, batches: DataFrame) -> DataFrame:
    """One score per landed file; files without lines score 100, PASS."""
    scores = read_or_empty(spark, scores_dir, SCORE_SCHEMA + ", epoch bigint").drop("epoch")
    zero = F.lit(0).cast("bigint")
    empty = batches.select("batch_id").join(scores.select("batch_id"), "batch_id", "left_anti").select(
        "batch_id", *[zero.alias(c) for c in ("lines", "duplicates", "null_amounts", "non_positive", "date_nulls")]
    )
    return scores.unionByName(with_score(empty))


# -- monthly deals with an event-time watermark -----------------------------------------------

WATERMARK_DAYS = 90


def first_appearances(lines: DataFrame) -> DataFrame:
    """Dated deals with the first file that brought each: its ``landed`` time and ``batch_id``.

    A deal comes out again when a later micro-batch repeats it; then ``since`` is before ``now``.
    """
    lines = lines.select("*", F.col("_metadata.file_modification_time").alias("landed"), F.current_timestamp().alias("taken"))
    deals = normalise_deals(lines, keep=("landed", "batch_id", "taken")).filter("funding_amount > 0 AND date IS NOT NULL")
    return deals.groupBy(deal_digest().alias("deal")).agg(
        F.min(F.struct("landed", "batch_id")).alias("file"), F.min("taken").alias("since"), F.max("taken").alias("now"),
        F.min("date").alias("date"), F.min("funding_amount").alias("funding_amount"),
    )


def run_monthly_deals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      delay_days: int = WATERMARK_DAYS) -> None:
    """Monthly deal counts and exact totals by deal date, with late deals counted apart.

    Each landed file's watermark is the latest deal date counted from earlier files
    minus ``delay_days``; a deal dated before it is late.  The latest date seen up to
    each micro-batch is kept in ``out_dir/seen`` keyed by batch id, and each batch's
    monthly counts in ``out_dir/months`` keyed the same way, so a replayed batch
    rewrites exactly its own output and reads only the state of the batch before.
    """

    def count_batch(batch: DataFrame, epoch_id: int) -> None:
        per_day = checkpointed(batch.filter("since = now").groupBy("file", "date").agg(
            F.count(F.lit(1)).alias("deals"), F.sum(money("funding_amount")).alias("funding_sum")
        ))
        latest = read_or_empty(spark, f"{out_dir}/seen/epoch={epoch_id - 1}", "latest date").agg(F.max("latest")).first()[0]
        latest = F.lit(latest).cast("date")
        earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        files = per_day.groupBy("file").agg(F.max("date").alias("newest"))
        files = files.select("file", F.date_sub(F.greatest(latest, F.max("newest").over(earlier)), delay_days).alias("watermark"))
        late = F.coalesce(F.col("date") < F.col("watermark"), F.lit(False))
        months = per_day.join(files, "file").groupBy(F.trunc("date", "month").alias("month")).agg(
            F.sum(F.when(late, 0).otherwise(F.col("deals"))).cast("bigint").alias("deals"),
            F.sum(F.when(~late, F.col("funding_sum"))).cast("decimal(38,6)").alias("funding_sum"),
            F.sum(F.when(late, F.col("deals")).otherwise(0)).cast("bigint").alias("late_deals"),
        )
        months.write.mode("overwrite").parquet(f"{out_dir}/months/epoch={epoch_id}")
        so_far = F.greatest(F.max("date"), latest)
        per_day.agg(so_far.alias("latest")).write.mode("overwrite").parquet(f"{out_dir}/seen/epoch={epoch_id}")

    deals = first_appearances(landed_lines(spark, landing_dir))
    _run(spark, deals.writeStream.outputMode("update").foreachBatch(count_batch).option("checkpointLocation", checkpoint_dir))


def read_monthly_deals(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per month with counted deals: on-time deals and their total, late deals."""
    parts = read_or_empty(spark, f"{out_dir}/months", "month date, deals bigint, funding_sum decimal(38,6), late_deals bigint, epoch bigint")
    per_month = parts.groupBy("month").agg(
        F.sum("deals").cast("bigint").alias("deals"), F.sum("funding_sum").alias("_sum"),
        F.sum("late_deals").cast("bigint").alias("late_deals"),
    )
    return per_month.select(
        "month", "deals", F.coalesce(F.round("_sum", 2), F.lit(0).cast(MONEY)).cast("double").alias("total_funding"), "late_deals",
    )
