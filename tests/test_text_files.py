"""Raw text files against Python's csv module, and amounts in dollars against decimals."""

import csv
from decimal import ROUND_HALF_UP, Decimal

import pytest

from comparing import data_root, same_rows
from fundsift.functions.text import NULL_TOKENS
from fundsift.operators.cleaning import CLEAN_COLUMNS, clean_deals
from fundsift.operators.currency import usd_deals
from fundsift.plans import jobs, store
from fundsift.plans.text_files import load_text_files, run_text_file_etl
from fundsift.session import work_dir
from fundsift.sources.csv_io import read_csv_text
from fundsift.sources.headers import REQUIRED_COLUMNS
from fundsift.sources.tables import DEAL_TEXT_COLUMNS, deal_rows, read_table

LINES = "file_id bigint, line_no int, text string"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    found = [root / request.param for root in (data_root(), data_root().parent) if (root / request.param).exists()]
    return str(found[0]) if found else pytest.skip("no such tables")


def parsed(line):
    return next(csv.reader([line.replace("\n", "\x00")], strict=True), [])


def test_lines_go_to_columns_as_the_csv_module_reads_them(spark, folder):
    lines = {(r.file_id, r.line_no): r.text for r in read_table(spark, folder, "raw_file_lines").collect()}
    headers = {f: [n.strip() for n in parsed(text.removeprefix("\ufeff"))] for (f, n), text in lines.items() if n == 1}
    values = []
    for (file, number), text in lines.items():
        names = headers[file]
        if number == 1 or not text.strip() or not set(REQUIRED_COLUMNS) <= set(names) or text.count('"') % 2:
            continue
        fields = [f.replace("\x00", "\n") for f in parsed(text)]
        if len(fields) <= len(names):
            row = dict(zip(names, fields))
            extra = {k: v.strip() for k, v in row.items() if k not in DEAL_TEXT_COLUMNS and v.strip() and v not in NULL_TOKENS}
            values.append((*[row.get(c) for c in DEAL_TEXT_COLUMNS], str(sorted(extra.items()))))
    raw = spark.createDataFrame(values, ", ".join(f"{c} string" for c in (*DEAL_TEXT_COLUMNS, "extra")))
    want = [tuple(r) for r in clean_deals(raw, extra=("extra",)).select(*CLEAN_COLUMNS, "extra").collect()]
    got = [(*r[:-1], str(sorted(r.extra.items()))) for r in jobs.mixed_header_load(spark, folder).collect()]
    assert want and same_rows(got, want)


def test_rejected_files_and_unread_lines_are_kept_apart(spark):
    # Made-up files: a good one, one without a round, and one without a header.
    good = "note,company_name,sector,funding_amount,date,round,note"
    given = [
        (1, 1, good), (1, 2, 'a "b",Acme,Fintech,5,2021-01-02,Seed'), (1, 3, '"a ""b""", acme,Fintech,$5,2021-1-2,seed,c'),
        (1, 3, '"a ""b""", acme,Fintech,$5,2021-1-2,seed,c'), (1, 4, "x,Acme,Fintech,$1,000,2021-01-02,Seed,,"),
        (1, 5, 'x,Acme,Fintech,7,2021-01-02,"Seed'), (1, 6, " \t"), (1, 7, ""), (1, 8, "N/A,Bolt,,8"), (1, 9, None),
        (2, 1, "company_name,sector,funding_amount,date"), (2, 2, "Acme,Fintech,9,2021-01-02"), (3, 2, "Acme,Fintech,9"),
    ]
    warehouse = store.Warehouse(work_dir(spark, "text-files-test"))
    stored = load_text_files(spark.createDataFrame(given, LINES), warehouse).collect()
    assert sorted((r.company_name, r.funding_amount, r["round"], r.extra) for r in stored) == [
        ("Acme", 5, "Seed", {"note": 'a "b"'}), ("Bolt", 8, None, {}),
    ]
    rejected = store.stored_table(spark, warehouse.rejected_files, "file_id bigint, missing_columns array<string>")
    assert {r.file_id: r.missing_columns for r in rejected.collect()} == {2: ["round"], 3: list(REQUIRED_COLUMNS)}
    unread = store.stored_table(spark, warehouse.unread_lines, LINES)
    assert sorted(r.line_no for r in unread.collect()) == [2, 4, 5]


def test_no_lines_give_no_deals(spark):
    assert load_text_files(spark.createDataFrame([], LINES), store.Warehouse(work_dir(spark, "text-files-test"))).isEmpty()


def test_dollar_amounts_are_exact(spark, folder):
    for rate in (Decimal(80), Decimal("83.25")):
        deals = usd_deals(deal_rows(spark, folder), rate)
        for r in deals.collect():
            amount = Decimal(repr(r.funding_amount)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            want = amount / rate if r.currency == "INR" else amount
            assert r.amount_usd == float(want.quantize(Decimal("0.01"), ROUND_HALF_UP))
    plain, clean = deals.select(*CLEAN_COLUMNS).distinct(), clean_deals(deal_rows(spark, folder))
    assert plain.exceptAll(clean).isEmpty() and clean.exceptAll(plain).isEmpty()
    assert {r.currency for r in deals.select("currency").distinct().collect()} == {"INR", "USD"}


def test_the_whole_job_keeps_extra_columns_and_short_lines(spark):
    # Made-up files with columns of their own; a padded value doesn't make another deal.
    head = "company_name,sector,funding_amount,date,round"
    given = [
        (1, 1, head + ",source_note,year"), (1, 2, "Acme,Fintech,5,2021-01-02,Seed, x ,1999"), (1, 3, "acme,Fintech,$5,2021-1-2,seed,x"),
        (1, 4, "Bolt,Fintech,7"), (1, 5, "Core,Fintech,-1,2021-01-02,Seed,y"), (2, 1, head + ",rating"), (2, 2, "Acme,Fintech,5,2021-01-02,Seed,NA"),
        (3, 1, "company_name,unread"), (3, 2, "Dune,x"),
    ]
    warehouse = store.Warehouse(work_dir(spark, "text-file-etl-test"))
    result = run_text_file_etl(spark.createDataFrame(given, LINES), warehouse)
    assert result.deals.columns == [*CLEAN_COLUMNS, "rating", "source_note"]
    rows = sorted((r.company_name, r.funding_amount, r.year, r.rating, r.source_note or "") for r in result.deals.collect())
    assert rows == [("Acme", 5, 2021, None, ""), ("Acme", 5, 2021, None, "x"), ("Bolt", 7, None, None, "")]
    report = result.report.first()
    assert report.missing_values["source_note"] == 2 and report.missing_values["rating"] == 3
    assert result.run_history.count() == 1 and len(result.insights) == 6


def test_missing_values_of_the_stored_text_files(spark, folder):
    loaded = jobs.mixed_header_load(spark, folder).collect()
    found = {r.column_name: r for r in jobs.raw_csv_etl_run(spark, folder).collect()}
    assert {r.rows for r in found.values()} == {len(loaded)} and found["funding_amount"].missing == 0
    for name, row in found.items():
        assert row.missing == sum((r[name] if name in CLEAN_COLUMNS else r.extra.get(name)) is None for r in loaded)


def test_short_and_long_csv_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b,c\n1\n1,2,3,4\n"x, y",NA, z \n')
    path = str(tmp_path / "a.csv")
    assert [tuple(r) for r in read_csv_text(spark, path).collect()] == [("1", None, None), ("1", "2", "3"), ("x, y", None, " z ")]
    assert read_csv_text(spark, path, mode="DROPMALFORMED").collect()[-1].a == "x, y"
    with pytest.raises(Exception):
        read_csv_text(spark, path, mode="FAILFAST").collect()
