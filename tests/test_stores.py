"""Loads and stored tables: repeated, overlapping and failing runs."""

import pytest
from pyspark.sql import functions as F

from fundsift.operators.cleaning import clean_deals
from fundsift.plans import etl, jobs, merge, store
from fundsift.session import work_dir
from fundsift.sources.tables import DEAL_ROW_COLUMNS, deal_rows, landing_batches

# Made-up deal lines: batch, line, company, amount.
LINES = [(1, 1, "Acme", "100"), (1, 2, "Bolt", "200"), (2, 1, "Acme", "100"), (2, 2, "Core", "300"), (3, 1, "Dune", "400")]


@pytest.fixture
def lines(spark):
    full = [(b, n, c, "Fintech", "Pune", a, "Seed", "Vc", "2021-01-02", "India") for b, n, c, a in LINES]
    return spark.createDataFrame(full, "batch_id bigint, line_no int, " + ", ".join(f"{c} string" for c in DEAL_ROW_COLUMNS[2:]))


def files(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "batch_id bigint")


def names(df):
    return sorted(r.company_name for r in df.collect())


def test_loads_offered_again_in_part_or_overlapping_lose_and_repeat_nothing(spark, lines):
    root = work_dir(spark, "merge-test")
    assert merge.run_load(spark, root, lines, files(spark, 1, 2)) == 3
    for again in ((1, 2), (1,), (2,)):
        assert merge.run_load(spark, root, lines, files(spark, *again)) == 0
        assert names(merge.stored_deals(spark, root)) == ["Acme", "Bolt", "Core"]
    assert merge.run_load(spark, root, lines, files(spark, 2, 3)) == 1
    assert names(merge.stored_deals(spark, root)) == ["Acme", "Bolt", "Core", "Dune"]
    assert merge.manifest(spark, root).agg(F.sum("rows_loaded")).first()[0] == 4


def test_a_load_that_breaks_before_the_manifest_changes_nothing(spark, lines, monkeypatch):
    root = work_dir(spark, "merge-test")
    merge.run_load(spark, root, lines, files(spark, 1))
    with monkeypatch.context() as broken:
        broken.setattr(merge, "manifest", lambda s, r, whole=merge.manifest: _fail_on_second_read(s, r, whole))
        _fail_on_second_read.reads = 0
        with pytest.raises(OSError):
            merge.run_load(spark, root, lines, files(spark, 2, 3))
    assert names(merge.stored_deals(spark, root)) == ["Acme", "Bolt"]
    assert merge.run_load(spark, root, lines, files(spark, 2, 3)) == 2


def _fail_on_second_read(spark, root, whole):
    _fail_on_second_read.reads += 1
    if _fail_on_second_read.reads > 2:  # after the rows are written, before the record
        raise OSError("storage went away")
    return whole(spark, root)


def test_incremental_merge_equals_one_cleaning(spark, small_dir):
    merged = jobs.incremental_deal_merge(spark, small_dir)
    clean = clean_deals(deal_rows(spark, small_dir).join(landing_batches(spark, small_dir), "batch_id", "left_semi"))
    assert merged.exceptAll(clean).isEmpty() and clean.exceptAll(merged).isEmpty()


def test_a_replaced_table_stays_readable_and_a_failed_write_keeps_the_old_one(spark):
    path = work_dir(spark, "store-test")
    first = store.overwrite_table(spark.range(3), path)
    second = store.overwrite_table(spark.range(5), path)
    assert (first.count(), second.count()) == (3, 5)
    with pytest.raises(Exception):
        store.overwrite_table(spark.range(9).select(F.raise_error(F.lit("broken")).cast("bigint").alias("id")), path)
    assert store.stored_table(spark, path, "id bigint").count() == 5


def test_etl_runs_and_stores_the_callers_queries_and_raises_on_a_bad_one(spark, lines):
    warehouse = store.Warehouse(work_dir(spark, "etl-test"))
    result = etl.run_funding_etl(spark, lines, warehouse, {"n": "SELECT COUNT(*) AS n FROM companies", "same": lambda d: d})
    assert result.insights["n"].first().n == 4 and names(result.insights["same"]) == ["Acme", "Bolt", "Core", "Dune"]
    assert result.report.first().total_records == 4
    again = etl.run_funding_etl(spark, lines.limit(1), warehouse)
    assert len(again.insights) == 6 and result.deals.count() == 4 and again.run_history.count() == 2
    with pytest.raises(Exception):
        etl.run_funding_etl(spark, lines, warehouse, {"bad": "SELECT nothing FROM companies"})


def test_lookup_in_the_store_by_year_gives_the_plain_lookup(spark, small_dir):
    for wanted in ({}, {"year": None}, {"year": 1900}, {"sector": None, "round_name": None}):
        found = jobs.deal_lookup_partitioned(spark, small_dir, **wanted)
        plain = jobs.insights.deal_lookup(jobs._clean(spark, small_dir), **wanted)
        assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()


def test_own_queries_give_a_row_for_each_cell(spark, small_dir):
    rows = jobs.own_named_queries(spark, small_dir, {"one": "SELECT 'a' AS t, 2 AS n"}).collect()
    assert {tuple(r) for r in rows} == {("one", 1, "n", None, 2.0), ("one", 1, "t", "a", None)}


def test_own_queries_may_return_anything(spark, small_dir):
    spark.range(3).createOrReplaceTempView("companies")
    own = {
        "twice": "SELECT sector, sector FROM companies WHERE sector IS NOT NULL ORDER BY sector DESC LIMIT 2",
        "odd/name": "SELECT 1 AS `a``b`, make_interval(1, 2) AS i, NULL AS n, array(1, 2) AS l",
        "all": "SELECT company_name FROM companies ORDER BY company_name NULLS LAST",
    }
    rows = jobs.own_named_queries(spark, small_dir, own).collect()
    assert {(r.column_name, r.text_value, r.number_value) for r in rows if r["query"] == "odd/name"} == {
        ("a`b", None, 1.0), ("i", "1 years 2 months", None), ("n", None, None), ("l", "[1, 2]", None)
    }
    assert [r.column_name for r in rows if r["query"] == "twice"] == ["sector"] * 4
    found = [r.text_value for r in sorted((r for r in rows if r["query"] == "all"), key=lambda r: r.position)]
    want = [r.company_name for r in jobs.clean_deals(spark, small_dir).collect()]
    assert found == sorted(want, key=lambda n: (n is None, (n or "").encode()))
    assert spark.table("companies").count() == 3


def test_components_of_chains_stars_and_lone_vertices(spark):
    from fundsift.operators.graph import connected_components

    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1050)]
    edges = spark.createDataFrame(chain + star + [(5, 5), (None, 3)], "src bigint, dst bigint")
    found = {r.vertex: r.component for r in connected_components(edges).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1050)]} | {5: 5}
    assert found == expected


def test_report_on_a_session_without_settings_finds_its_own_scratch_folder(spark, small_dir):
    assert jobs.quality_report(spark, small_dir).first().total_records > 0


def test_cleaning_takes_absent_and_extra_columns(spark, lines):
    clean = clean_deals(lines.drop("city").withColumn("note", F.col("batch_id") % 2), extra=("note",))
    assert sorted((r.company_name, r.city, r.note) for r in clean.collect()) == [
        ("Acme", None, 0), ("Acme", None, 1), ("Bolt", None, 1), ("Core", None, 0), ("Dune", None, 1)
    ]
