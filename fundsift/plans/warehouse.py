"""A fact table of deals that points to a company table and an investor table.

Every name gets its id once.  Ids that were given are stored with their names and looked up first, so
loading again, or loading further deals, leaves them as they are.  Registered names take the id of the
register.  Other names get negative ids, counted down, which leaves the rest to the registers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsift.functions.text import normalise_text, title_case
from fundsift.operators.investor_names import spelling_map
from fundsift.operators.numbering import number_rows
from fundsift.plans.store import overwrite_table, stored_table
from fundsift.session import checkpointed

KEY_SCHEMA = "name string, id bigint, registered boolean"
MEMBER_SCHEMA = "id bigint, name string, registered boolean"


def register_of_companies(directory: DataFrame) -> DataFrame:
    """``id`` and ``name`` of the directory's companies, names cleaned like those of deals."""
    return directory.select(F.col("company_id").cast("bigint").alias("id"), title_case(normalise_text("company_name")).alias("name"))


def give_keys(spark: SparkSession, names: DataFrame, matches: DataFrame, register: DataFrame, path: str) -> DataFrame:
    """The stored keys of all names so far, those of ``names`` included: ``name``, ``id``, ``registered``.

    ``matches`` has the registered ``id`` of each ``name`` that has one; ``register`` has all ids in use there.
    """
    given = stored_table(spark, path, KEY_SCHEMA)
    fresh = names.filter("name IS NOT NULL").distinct().join(given, "name", "left_anti")
    fresh = checkpointed(fresh.join(matches, "name", "left").select("name", "id"))
    lowest = given.select("id").unionByName(register.select("id")).agg(F.least(F.min("id"), F.lit(0)).alias("lowest")).first()["lowest"]
    unknown = number_rows(fresh.filter("id IS NULL").select("name"), ["name"], "number")
    keys = given.unionByName(fresh.filter("id IS NOT NULL").withColumn("registered", F.lit(True)))
    own = unknown.select("name", (F.lit(lowest or 0) - F.col("number")).alias("id"), F.lit(False).alias("registered"))
    return overwrite_table(keys.unionByName(own), path)


def store_members(spark: SparkSession, keys: DataFrame, register: DataFrame, path: str) -> DataFrame:
    """Replace the table of all companies or investors: the register, rows it once had, and names with ids of their own."""
    current = register.filter("id IS NOT NULL").groupBy("id").agg(F.min("name").alias("name")).withColumn("registered", F.lit(True))
    own = keys.filter("NOT registered").select("id", "name", "registered")
    former = stored_table(spark, path, MEMBER_SCHEMA).filter("registered").join(current, "id", "left_anti")
    return overwrite_table(current.unionByName(former).unionByName(own), path)


def check_references(facts: DataFrame, column: str, members: DataFrame) -> None:
    """Raise unless every id in ``column`` stands exactly once in ``members``."""
    used = facts.filter(F.col(column).isNotNull()).select(F.col(column).alias("id")).distinct()
    rows = members.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    wrong = used.join(rows, "id", "left").filter(~F.col("rows").eqNullSafe(1)).limit(3).collect()
    if wrong:
        raise RuntimeError(f"{column} without exactly one row of its own: {[row['id'] for row in wrong]}")


def load_warehouse(deals: DataFrame, directory: DataFrame, investors: DataFrame, root: str) -> DataFrame:
    """Replace the fact table under ``root`` with ``deals``, names replaced by ids, and return it.

    ``companies`` and ``investors`` beside it hold the names.  The new fact table becomes current only
    after all its ids have been found there.
    """
    spark, deals = deals.sparkSession, checkpointed(deals)
    companies = register_of_companies(directory)
    by_name = companies.filter("name IS NOT NULL").groupBy("name").agg(F.min("id").alias("id"))
    company_keys = give_keys(spark, deals.select(F.col("company_name").alias("name")), by_name, companies, f"{root}/company_keys")

    known = investors.select(F.col("investor_id").cast("bigint").alias("id"), F.col("investor_name").alias("name"))
    spellings = spelling_map(deals, investors).select(F.col("investor").alias("name"), F.col("investor_id").cast("bigint").alias("id"))
    investor_keys = give_keys(spark, deals.select(F.col("investor").alias("name")), spellings, known, f"{root}/investor_keys")

    facts = deals
    for column, keys, key, flag in (
        ("company_name", company_keys, "company_id", "company_listed"), ("investor", investor_keys, "investor_id", "investor_known"),
    ):
        ids = keys.select(F.col("name").alias(column), F.col("id").alias(key), F.col("registered").alias(flag))
        facts = facts.join(ids, column, "left").withColumn(flag, F.coalesce(flag, F.lit(False))).drop(column)
    keys_first = ["company_id", "company_listed", "investor_id", "investor_known"]
    facts = checkpointed(facts.select(*keys_first, *[c for c in facts.columns if c not in keys_first]))
    check_references(facts, "company_id", store_members(spark, company_keys, companies, f"{root}/companies"))
    check_references(facts, "investor_id", store_members(spark, investor_keys, known, f"{root}/investors"))
    return overwrite_table(facts, f"{root}/deals")
