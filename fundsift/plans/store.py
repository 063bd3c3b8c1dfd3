"""Storing the deals table: overwrite, run history, declared schema, partitioned layout.

Tables are Parquet folders.  A load replaces the deals table and, only after that write
has succeeded, appends one record to the run history; a failed write raises and appends
nothing.  The history assumes one writer at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsift.operators.cleaning import CLEAN_COLUMNS, CLEAN_SCHEMA

RUN_HISTORY_SCHEMA = "id bigint, run_at timestamp, rows_loaded bigint"
VERSION_SCHEMA = "version bigint, folder string"

# The stored table's declared columns, types and NOT NULL constraints, in declared order.
DECLARED_COLUMNS = (
    ("company_name", "string", True),
    ("sector", "string", False),
    ("city", "string", False),
    ("funding_amount", "double", True),
    ("round", "string", False),
    ("investor", "string", False),
    ("date", "date", False),
    ("year", "int", False),
    ("country", "string", False),
)


@dataclass(frozen=True)
class Warehouse:
    """Where one deployment keeps its tables."""

    root: str

    @property
    def deals(self) -> str:
        return f"{self.root}/deals"

    @property
    def deliveries(self) -> str:
        return f"{self.root}/deliveries"

    @property
    def replaced_deals(self) -> str:
        return f"{self.root}/replaced_deals"

    @property
    def rejected_files(self) -> str:
        return f"{self.root}/rejected_files"

    @property
    def unread_lines(self) -> str:
        return f"{self.root}/unread_lines"

    @property
    def run_history(self) -> str:
        return f"{self.root}/pipeline_runs"

    @property
    def quality_report(self) -> str:
        return f"{self.root}/quality_report"

    @property
    def insights(self) -> str:
        return f"{self.root}/insights"

    @property
    def deals_by_year(self) -> str:
        return f"{self.root}/deals_by_year"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` if none exists yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def publish(spark: SparkSession, path: str, folder: str) -> None:
    """Make ``folder`` the current version of the table at ``path``."""
    versions = read_or_empty(spark, f"{path}/versions", VERSION_SCHEMA)
    last = versions.agg(F.max("version")).first()[0] or 0
    spark.createDataFrame([(last + 1, folder)], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version of the table at ``path``; None before the first."""
    latest = read_or_empty(spark, f"{path}/versions", VERSION_SCHEMA).orderBy(F.desc("version")).first()
    return latest["folder"] if latest else None


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it as stored.

    The rows go to a new folder, which becomes current only once all are written.  A failed
    write leaves the old table, and frames that read it keep working.
    """
    folder = f"{path}/data-{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    publish(df.sparkSession, path, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current version of a table written by ``overwrite_table``; empty before the first."""
    folder = current_version(spark, path)
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)


def append_run_record(spark: SparkSession, path: str, rows_loaded: int) -> DataFrame:
    """Append one history record: id one more than the largest so far, wall-clock time."""
    history = read_or_empty(spark, path, RUN_HISTORY_SCHEMA)
    last = history.agg(F.max("id")).first()[0] or 0
    record = spark.createDataFrame([(last + 1, rows_loaded)], "id bigint, rows_loaded bigint")
    record = record.select("id", F.current_timestamp().alias("run_at"), "rows_loaded")
    record.write.mode("append").parquet(path)
    return spark.read.schema(RUN_HISTORY_SCHEMA).parquet(path)


def conform(df: DataFrame) -> DataFrame:
    """The deals with the declared column order and types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind, _ in DECLARED_COLUMNS])


def not_null_report(df: DataFrame) -> DataFrame:
    """Per declared column: type, NOT NULL flag, null count and NOT NULL violations.

    Violating rows are reported, not dropped.
    """
    counts = df.agg(*[F.count_if(F.col(name).isNull()).cast("bigint").alias(name) for name, _, _ in DECLARED_COLUMNS])
    long = counts.unpivot([], [name for name, _, _ in DECLARED_COLUMNS], "column_name", "null_count")
    spark = df.sparkSession
    declared = spark.createDataFrame(
        [(name, kind, not_null, pos) for pos, (name, kind, not_null) in enumerate(DECLARED_COLUMNS)],
        "column_name string, data_type string, not_null boolean, pos int",
    )
    return (
        F.broadcast(declared).join(long, "column_name")
        .select(
            "column_name", "data_type", "not_null", "null_count",
            F.when(F.col("not_null"), F.col("null_count")).otherwise(F.lit(0)).cast("bigint").alias("violations"),
            "pos",
        )
        .orderBy("pos")
        .drop("pos")
    )


def create_if_absent(spark: SparkSession, path: str) -> None:
    """Create an empty deals table with the declared schema unless one exists."""
    schema = ", ".join(f"{name} {kind}" for name, kind, _ in DECLARED_COLUMNS)
    existing = read_or_empty(spark, path, schema)
    if existing.inputFiles():
        return
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def write_partitioned_by_year(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` laid out for lookups by year, sector, round.

    Rows are range-partitioned on (year, sector, round), so a large year spreads over
    several tasks and files, then sorted by those columns within each file and written
    one folder per year (a null year gets its own folder).  As in ``overwrite_table``, a failed
    write leaves the old table.  Readers filtering on year
    touch only that folder; Parquet statistics on sector and round prune row groups.
    """
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # Company and amount split a combination that holds many deals.
    laid_out = df.repartitionByRange(int(parts), "year", "sector", "round", "company_name", "funding_amount").sortWithinPartitions("year", "sector", "round")
    folder = f"{path}/data-{uuid.uuid4().hex[:12]}"
    laid_out.write.partitionBy("year").parquet(folder)
    publish(df.sparkSession, path, folder)


def read_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """One year of the table written by ``write_partitioned_by_year``, reading that year's folder only.

    A year that isn't stored has no rows.
    """
    table = current_version(spark, path)
    folder = f"{table}/year={year}"
    if table is None or not path_exists(spark, folder):
        return spark.createDataFrame([], CLEAN_SCHEMA)
    found = spark.read.option("basePath", table).parquet(folder).select(*CLEAN_COLUMNS)
    if others := [file for file in found.inputFiles() if f"/year={year}/" not in file]:
        raise RuntimeError(f"files of other years would be read: {others[:3]}")
    return found


def read_partitioned_by_year(spark: SparkSession, path: str) -> DataFrame:
    """The table written by ``write_partitioned_by_year``, columns in the deals order."""
    return stored_table(spark, path, CLEAN_SCHEMA).select(*CLEAN_COLUMNS)
