"""Loading landed files into the deals table incrementally, one load at a time.

A load takes the files not loaded before, cleans their lines, and inserts only deals the
table does not hold yet (compared in all nine columns, nulls equal).  Its rows and its
list of files go to a new folder.  One record in the manifest, written last, makes the whole
load part of the table: a load that fails before that leaves the table as it was, and its
files can be offered again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsift.operators.cleaning import CLEAN_COLUMNS, CLEAN_SCHEMA, clean_deals
from fundsift.plans.store import read_or_empty

# One record for each load: when it ran, how many deals it inserted and where they are.
MANIFEST_SCHEMA = "id bigint, run_at timestamp, rows_loaded bigint, folder string"


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """The run records of all finished loads."""
    return read_or_empty(spark, f"{root}/manifest", MANIFEST_SCHEMA)


def _of_all_loads(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    folders = [f"{row.folder}/{table}" for row in manifest(spark, root).select("folder").collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def stored_deals(spark: SparkSession, root: str) -> DataFrame:
    """The deals of all finished loads."""
    return _of_all_loads(spark, root, "deals", CLEAN_SCHEMA)


def not_stored(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Those of the distinct ``candidates`` that ``existing`` doesn't hold, nulls equal.

    Grouping finds them by hash; a join would sort both tables by all nine columns first.
    """
    both = candidates.withColumn("stored", F.lit(False)).unionByName(existing.withColumn("stored", F.lit(True)))
    return both.groupBy(*CLEAN_COLUMNS).agg(F.max("stored").alias("stored")).filter("NOT stored").select(*CLEAN_COLUMNS)


def run_load(spark: SparkSession, root: str, rows: DataFrame, offered: DataFrame) -> int:
    """Load those files of ``offered`` (batch_id) that are new, with their lines in ``rows``; return deals inserted."""
    folder = f"{root}/load-{uuid.uuid4().hex[:12]}"
    loaded = _of_all_loads(spark, root, "files", "batch_id bigint")
    offered.select(F.col("batch_id").cast("bigint")).distinct().join(loaded, "batch_id", "left_anti").write.parquet(f"{folder}/files")
    fresh = spark.read.schema("batch_id bigint").parquet(f"{folder}/files")
    if fresh.isEmpty():
        return 0
    candidates = clean_deals(rows.join(fresh, "batch_id", "left_semi"))
    not_stored(candidates, stored_deals(spark, root)).write.parquet(f"{folder}/deals")
    inserted = spark.read.schema(CLEAN_SCHEMA).parquet(f"{folder}/deals").count()
    last = manifest(spark, root).agg(F.max("id")).first()[0] or 0
    record = spark.createDataFrame([(last + 1, inserted, folder)], "id bigint, rows_loaded bigint, folder string")
    record.select("id", F.current_timestamp().alias("run_at"), "rows_loaded", "folder").coalesce(1).write.mode("append").parquet(
        f"{root}/manifest"
    )
    return inserted


def merge_all(spark: SparkSession, root: str, rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Load all files, one load for each calendar year of arrival, and return the stored deals.

    Lines are set aside by year first, so that a load reads its own and no others.
    """
    files = batches.select("batch_id", F.year("arrived_at").alias("load_year"))
    staged = f"{root}/staged-{uuid.uuid4().hex[:12]}"
    rows.join(files, "batch_id").write.partitionBy("load_year").parquet(staged)
    lines = spark.read.parquet(staged)
    for row in files.select("load_year").distinct().orderBy("load_year").collect():
        of_year = F.col("load_year") == row.load_year
        run_load(spark, root, lines.filter(of_year).drop("load_year"), files.filter(of_year))
    return stored_deals(spark, root)
