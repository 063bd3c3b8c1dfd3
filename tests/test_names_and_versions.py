"""Matched names and places, timelines, and stored deals that change, against plain restatements."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from comparing import data_root, same_rows
from fundsift.operators.cleaning import clean_deals
from fundsift.operators.insights import sector_funding
from fundsift.plans import jobs, store, versions
from fundsift.session import checkpointed, work_dir
from fundsift.sources.tables import DEAL_ROW_COLUMNS, company_directory, deal_rows, investors, landing_batches

CENT = Decimal("0.01")


def cents(values):
    return float(sum(Decimal(repr(v)).quantize(Decimal("0.000001"), ROUND_HALF_UP) for v in values).quantize(CENT, ROUND_HALF_UP))


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    found = [root / request.param for root in (data_root(), data_root().parent) if (root / request.param).exists()]
    return str(found[0]) if found else pytest.skip("no such tables")


def test_investor_spellings_go_to_the_longest_known_name(spark, folder):
    fold = lambda name: re.sub(r"\s+", " ", name.strip()).lower()
    known = defaultdict(list)
    for r in investors(spark, folder).collect():
        if r.investor_id is not None and r.investor_name and fold(r.investor_name):
            known[fold(r.investor_name)].append((r.investor_id, r.investor_name))
    groups = defaultdict(list)
    for r in clean_deals(deal_rows(spark, folder)).filter("investor IS NOT NULL").collect():
        text = fold(r.investor)
        names = [n for n in known if text == n or text.startswith(n) and not text[len(n)].isalnum()]
        groups[min(known[max(names, key=len)]) if names else (None, None)].append(r)
    want = [(*who, len({r.investor for r in rs}), len(rs), cents(r.funding_amount for r in rs)) for who, rs in groups.items()]
    assert same_rows([tuple(r) for r in jobs.investor_canonical_names(spark, folder).collect()], want)


def test_swapped_places_by_the_directory(spark, folder):
    cleaned = jobs.title_case(jobs.normalise_text("x"))
    title = lambda df, c: df.withColumn("x", F.col(c)).withColumn(f"_{c}", cleaned).drop("x")
    listed, lines = company_directory(spark, folder), deal_rows(spark, folder)
    for c in ("company_name", "city", "country"):
        listed, lines = title(listed, c), title(lines, c)
    listed = listed.collect()
    cities, countries = {r._city for r in listed} - {None}, {r._country for r in listed} - {None}
    homes = {(r._company_name, r._city) for r in listed if r._company_name and r._city}
    want = []
    for r in lines.collect():
        bad_city = r._city in countries - cities
        bad_country = r._country in cities - countries
        if bad_city and (bad_country or r._country is None) or bad_country and r._city is None:
            home = (r._company_name, r._country) in homes
            want.append((r.batch_id, r.line_no, r.company_name, r.city, r.country, r._country, r._city, home))
    assert want and same_rows([tuple(r) for r in jobs.city_country_swaps(spark, folder).collect()], want)


def test_timeline_adds_up_by_company_and_date(spark, folder):
    days = defaultdict(lambda: defaultdict(list))
    for r in clean_deals(deal_rows(spark, folder)).filter("company_name IS NOT NULL AND date IS NOT NULL").collect():
        days[r.company_name][r.date].append(r.funding_amount)
    want = []
    for company, dates in days.items():
        so_far, previous = [], None
        for date in sorted(dates):
            so_far += dates[date]
            gap = (date - previous).days if previous else None
            want.append((company, date, len(dates[date]), cents(dates[date]), cents(so_far), gap))
            previous = date
    assert same_rows([tuple(r) for r in jobs.company_funding_timeline(spark, folder).collect()], want)


def test_withdrawing_a_file_keeps_what_others_delivered_and_can_be_undone(spark, folder):
    rows, root = deal_rows(spark, folder), store.Warehouse(work_dir(spark, "withdraw-test"))
    batch = rows.groupBy("batch_id").count().filter("batch_id IS NOT NULL").orderBy(F.desc("count"), "batch_id").first().batch_id
    whole, rest = clean_deals(rows), clean_deals(rows.filter(~F.col("batch_id").eqNullSafe(batch)))
    steps = [(versions.load_files(spark, rows, root), whole)]
    steps += [(versions.withdraw_file(spark, batch, root), rest) for _ in range(2)]
    steps += [(versions.load_files(spark, rows.filter(F.col("batch_id") == batch), root), whole)]
    for got, want in steps:
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_each_yearly_run_keeps_the_result_of_its_files(spark, folder):
    rows, batches = deal_rows(spark, folder), landing_batches(spark, folder).filter("arrived_at IS NOT NULL")
    got = jobs.insight_run_comparison(spark, folder).collect()
    runs = sorted({r.run_year for r in got})
    for year in (runs[len(runs) // 2], runs[-1]):
        arrived = batches.filter(F.year("arrived_at") <= year).select("batch_id").distinct()
        want = sector_funding(clean_deals(rows.join(arrived, "batch_id", "left_semi"))).drop("avg_funding")
        assert same_rows([(r.sector, r.deals, r.total_funding) for r in got if r.run_year == year], [tuple(r) for r in want.collect()])
    assert sum(r.new_deals for r in got) == sum(r.deals for r in got if r.run_year == runs[-1])
    assert min(r.new_deals for r in got) >= 0


def test_the_last_placed_version_of_a_deal_stands(spark):
    # Made-up lines: batch, line, company, amount, date.  Batch 1 arrives last; batch 3 delivers batch 2 again.
    given = [
        (1, 1, "Acme", "300", "2021-01-02"), (2, 1, "acme", "$100", "2021-01-02"), (2, 2, "Bolt", "5", None),
        (2, 3, "Bolt", "6", None), (4, 1, "Acme", "200", "2021-01-02"), (3, 1, "Acme", "100", "2021-01-02"),
    ]
    full = [(b, n, c, "Fintech", "Pune", a, "Seed", "Vc", d, "India") for b, n, c, a, d in given]
    lines = spark.createDataFrame(full, "batch_id bigint, line_no int, " + ", ".join(f"{c} string" for c in DEAL_ROW_COLUMNS[2:]))
    batches = spark.sql("SELECT b AS batch_id, timestamp(t) AS arrived_at FROM VALUES (2L, '2020-01-01'), (4L, '2020-02-01'), (3L, '2020-03-01'), (1L, '2020-04-01') AS v(b, t)")
    warehouse = store.Warehouse(work_dir(spark, "corrections-test"))
    stored = versions.store_corrected(lines, batches, warehouse)
    assert sorted((r.company_name, r.funding_amount, r.versions) for r in stored.collect()) == [("Acme", 300, 3), ("Bolt", 5, 1), ("Bolt", 6, 1)]
    replaced = store.stored_table(spark, warehouse.replaced_deals, store.CLEAN_SCHEMA)
    assert sorted(r.funding_amount for r in replaced.collect()) == [100, 200]


def test_files_loaded_one_by_one_give_the_same_deals(spark):
    # Made-up lines: a deal that is corrected twice, one that stays, one without a date, and deliveries that repeat.
    lines = [
        (1, 1, "Acme", "100", "2021-01-02"), (1, 2, "Bolt", "5", None), (1, 3, "Calm", "7", "2021-03-04"),
        (2, 1, "Acme", "200", "2021-01-02"), (2, 2, "Bolt", "6", None), (3, 1, "Acme", "100", "2021-01-02"), (3, 2, "Acme", "300", "2021-01-02"),
    ]
    full = [(b, n, c, "Fintech", "Pune", a, None, "Vc", d, "India") for b, n, c, a, d in lines]
    frame = lambda rows: spark.createDataFrame(rows, "batch_id bigint, line_no int, " + ", ".join(f"{c} string" for c in DEAL_ROW_COLUMNS[2:]))
    batches = spark.sql("SELECT b AS batch_id, timestamp(t) AS arrived_at FROM VALUES (1L, '2020-01-01'), (2L, '2020-02-01'), (3L, '2020-03-01') AS v(b, t)")
    want = [("Acme", 300, 3), ("Bolt", 5, 1), ("Bolt", 6, 1), ("Calm", 7, 1)]
    for order in ([1, 2, 3], [3, 1, 2, 1]):
        warehouse = store.Warehouse(work_dir(spark, "corrections-test"))
        for file in order:
            stored = versions.store_corrected(frame([r for r in full if r[0] == file]), batches, warehouse)
        assert sorted((r.company_name, r.funding_amount, r.versions) for r in stored.collect()) == want
        replaced = store.stored_table(spark, warehouse.replaced_deals, store.CLEAN_SCHEMA)
        assert sorted(r.funding_amount for r in replaced.collect()) == [100, 200]


def test_intermediate_results_are_stored_as_parquet(spark):
    kept = checkpointed(spark.range(5))
    assert kept.count() == 5 and all(file.endswith(".parquet") for file in kept.inputFiles()) and kept.inputFiles()


def test_versions_add_up_to_the_clean_deals(spark, folder):
    total = jobs.corrected_deal_store(spark, folder).agg(F.sum("versions")).first()[0]
    assert total == clean_deals(deal_rows(spark, folder)).count()
