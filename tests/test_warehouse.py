"""The deal warehouse: ids that stay, and names that can be read back."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from comparing import data_root, same_frames, same_rows
from fundsift.operators.currency import usd_deals
from fundsift.plans import warehouse
from fundsift.plans.store import stored_table
from fundsift.session import work_dir
from fundsift.sources.tables import company_directory, deal_rows, investors

DEAL_SCHEMA = "company_name string, investor string, funding_amount double"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    found = [root / request.param for root in (data_root(), data_root().parent) if (root / request.param).exists()]
    return str(found[0]) if found else pytest.skip("no such tables")


def test_every_deal_keeps_its_values_and_finds_its_names(spark, folder):
    deals, directory, known = usd_deals(deal_rows(spark, folder)), company_directory(spark, folder), investors(spark, folder)
    root = work_dir(spark, "warehouse-test")
    facts = warehouse.load_warehouse(deals, directory, known, root)
    rest = [c for c in deals.columns if c not in ("company_name", "investor")]
    assert same_frames(facts.select(rest), deals.select(rest))

    companies = stored_table(spark, f"{root}/companies", warehouse.MEMBER_SCHEMA).select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    named = facts.join(companies, "company_id", "left")
    assert same_frames(named.select("company_name", *rest), deals.select("company_name", *rest))

    listed = defaultdict(list)
    for row in warehouse.register_of_companies(directory).collect():
        listed[row.name].append(row.id)
    for row in named.select("company_name", "company_id", "company_listed").distinct().collect():
        own = row.company_name is not None and row.company_name in listed
        assert row.company_listed == own
        assert row.company_id == min(listed[row.company_name]) if own else row.company_id is None or row.company_id < 0

    fold = lambda name: re.sub(r"\s+", " ", name.strip()).lower()
    names = {fold(r.investor_name) for r in known.collect() if r.investor_name}
    matches = lambda text: any(n and (text == n or text.startswith(n) and not text[len(n)].isalnum()) for n in names)
    want = sum(matches(fold(r.investor)) for r in deals.filter("investor IS NOT NULL").collect())
    assert facts.filter("investor_known").count() == want


def test_given_ids_stay_when_deals_and_registers_grow(spark):
    # Made-up deals and registers.
    deals = [("Acme", "Big Fund (lead)", 1.0), ("Bolt", "Someone", 2.0), (None, None, 3.0)]
    directory = [(7, " acme "), (5, "ACME"), (9, "Other")]
    known = [(1, "Big Fund"), (2, "Big")]
    frame = lambda rows: spark.createDataFrame(rows, DEAL_SCHEMA)
    companies = lambda rows: spark.createDataFrame(rows, "company_id bigint, company_name string")
    funds = lambda rows: spark.createDataFrame(rows, "investor_id bigint, investor_name string")
    root = work_dir(spark, "warehouse-test")
    load = lambda d, c, i: [tuple(r) for r in warehouse.load_warehouse(frame(d), companies(c), funds(i), root).collect()]
    first = [(5, True, 1, True, 1.0), (-1, False, -1, False, 2.0), (None, False, None, False, 3.0)]
    assert same_rows(load(deals, directory, known), first)
    assert same_rows(load(deals, directory, known), first)
    more = [("Aaa", "someone", 4.0), ("Other", "Big", 5.0)]
    # Bolt has an id by now, and the register takes a negative one itself.
    grown = [(-5, "New"), (5, "ACME"), (9, "Other"), (11, "Bolt")]
    second = [(-6, False, -2, False, 4.0), (9, True, 2, True, 5.0)]
    assert same_rows(load(deals + more, grown, known), first + second)
    stored = stored_table(spark, f"{root}/companies", warehouse.MEMBER_SCHEMA)
    assert sorted(r.id for r in stored.collect()) == [-6, -5, -1, 5, 7, 9, 11]


def test_an_id_of_two_companies_is_refused(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,)], "company_id bigint")
    members = spark.createDataFrame([(1, "A", True), (2, "B", True), (2, "C", False)], warehouse.MEMBER_SCHEMA)
    with pytest.raises(RuntimeError, match="2"):
        warehouse.check_references(facts, "company_id", members)
    warehouse.check_references(facts, "company_id", members.filter("name != 'C'"))


def test_no_deals(spark):
    empty = spark.createDataFrame([], DEAL_SCHEMA)
    directory = spark.createDataFrame([], "company_id bigint, company_name string")
    known = spark.createDataFrame([], "investor_id bigint, investor_name string")
    assert warehouse.load_warehouse(empty, directory, known, work_dir(spark, "warehouse-test")).count() == 0
