"""Profiles, name variants, replays and linked groups against plain Python over the same lines."""

import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from comparing import data_root, same_rows
from fundsift.functions.text import NULL_TOKENS
from fundsift.operators import networks, profiling, synth
from fundsift.operators.cleaning import normalise_deals
from fundsift.operators.networks import company_rename_chains
from fundsift.plans import jobs, store
from fundsift.sources.tables import DEAL_TEXT_COLUMNS, company_directory, deal_rows, landing_batches


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    found = [root / request.param for root in (data_root(), data_root().parent) if (root / request.param).exists()]
    return str(found[0]) if found else pytest.skip("no such tables")


@pytest.fixture(scope="module")
def lines(spark, folder):
    return deal_rows(spark, folder).collect()


@pytest.fixture(scope="module")
def deals(spark, folder):
    return jobs.clean_deals(spark, folder).collect()


def cleaned(text):
    return None if text is None or text in NULL_TOKENS else text.strip() or None


def rows_of(frame):
    return [tuple(r) for r in frame.collect()]


def groups_of(links):
    """Each name's group, joined link by link."""
    group = {}
    for a, b in links:
        both = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(both, both))
    return group


def test_column_profile(spark, folder, lines):
    want = []
    for c in DEAL_TEXT_COLUMNS:
        values = [r[c] for r in lines]
        texts = [v for v in values if v is not None]
        padded = [v for v in texts if v.strip() and v not in NULL_TOKENS and v != v.strip()]
        want.append((
            c, len(values), len(values) - len(texts), sum(not v.strip() for v in texts), sum(v in NULL_TOKENS for v in texts),
            len(padded), len(set(texts)), max(map(len, texts), default=0),
        ))
    assert same_rows(rows_of(jobs.raw_column_profile(spark, folder)), want)
    none = profiling.raw_column_profile(deal_rows(spark, folder).limit(0))
    assert same_rows(rows_of(none), [(c, *[0] * 7) for c in DEAL_TEXT_COLUMNS])


def test_unreadable_amounts_and_dates(spark, folder, lines):
    def is_date(text):
        try:
            return bool(re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text) and date(*map(int, text.split("-"))))
        except ValueError:
            return False

    number = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    reads = {"funding_amount": lambda v: number.fullmatch(re.sub(r"[$₹,\s]", "", v)), "date": is_date}
    want = Counter((c, v) for r in lines for c, read in reads.items() if (v := cleaned(r[c])) and not read(v))
    assert want and same_rows(rows_of(jobs.unparseable_values(spark, folder)), [(*k, n) for k, n in want.items()])


def test_spellings_of_companies_and_investors(spark, folder, lines, deals):
    raw = Counter(r.company_name for r in lines if cleaned(r.company_name))
    forms = defaultdict(list)
    for spelling in raw:
        forms[cleaned(spelling).title()].append(spelling)
    want = [(form, s, raw[s]) for form, found in forms.items() if len(found) > 1 for s in found]
    assert want and same_rows(rows_of(jobs.company_name_variants(spark, folder)), want)

    named = Counter(r.investor for r in deals if r.investor)
    forms = defaultdict(list)
    for spelling in named:
        forms["".join(map(str.lower, re.sub(r"\s+", " ", spelling)))].append(spelling)
    want = [(form, s, named[s]) for form, found in forms.items() if len(found) > 1 for s in found]
    assert want and same_rows(rows_of(jobs.investor_name_variants(spark, folder)), want)


def test_sectors_that_the_directory_does_not_have(spark, folder, deals):
    listed = defaultdict(set)
    for r in company_directory(spark, folder).collect():
        if cleaned(r.company_name) and cleaned(r.sector):
            listed[cleaned(r.company_name).title()].add(cleaned(r.sector).title())
    found = Counter((r.company_name, r.sector) for r in deals if r.sector and r.sector not in listed.get(r.company_name, {r.sector}))
    want = [(company, sector, min(listed[company]), n) for (company, sector), n in found.items()]
    assert want and same_rows(rows_of(jobs.sector_mismatches(spark, folder)), want)


def test_files_delivered_again(spark, folder):
    per_file = defaultdict(list)
    for r in normalise_deals(deal_rows(spark, folder), keep=("batch_id",)).collect():
        per_file[r.batch_id].append(tuple(r)[1:])
    want, seen = [], set()
    for r in sorted(landing_batches(spark, folder).collect(), key=lambda r: (r.arrived_at, r.batch_id)):
        known = sum(deal in seen for deal in per_file[r.batch_id])
        want.append((r.batch_id, len(per_file[r.batch_id]), known, 0 < len(per_file[r.batch_id]) == known))
        seen.update(per_file[r.batch_id])
    assert any(r[2] for r in want) and same_rows(rows_of(jobs.replayed_batches(spark, folder)), want)


def test_syndicates_and_rename_chains(spark, folder, deals):
    group = groups_of((("investor", r.investor), ("company", r.company_name)) for r in deals if r.investor and r.company_name)
    want = []
    for (kind, name), members in group.items():
        investors = [n for k, n in members if k == "investor"]
        if kind == "investor":
            want.append((name, min(investors), len(investors)))
    assert want and same_rows(rows_of(jobs.investor_syndicates(spark, folder)), want)

    found = [re.match(r"(?s)(.*?) \(Formerly ([^)]*)\)", r.company_name or "") for r in deals]
    group = groups_of((m[1].strip(), m[2].strip()) for m in found if m)
    assert same_rows(rows_of(jobs.company_rename_chains(spark, folder)), [(n, min(g), len(g)) for n, g in group.items()])


def test_a_chain_of_renames(spark):
    names = ["C (Formerly B) x", "B  (Formerly  A)", "E (Formerly D)", "F", None]
    got = rows_of(company_rename_chains(spark.createDataFrame([(n,) for n in names], "company_name string")))
    assert sorted(got) == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 2), ("E", "D", 2)]


def test_approximate_counts_and_median(spark, folder, deals):
    exact = defaultdict(list)
    for r in deals:
        if r.company_name and r.year is not None:
            exact[r.sector, r.year].append(r.company_name)
    got = {(r.sector, r.year): (r.deals, r.companies) for r in jobs.approx_distinct_companies(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, names in exact.items():
        assert got[key][0] == len(names) and abs(got[key][1] - len(set(names))) <= 0.05 * len(set(names))
    amounts = sorted(r.funding_amount for r in deals)
    n, median = rows_of(jobs.approx_median_amount(spark, folder))[0]
    assert n == len(amounts) and abs(amounts.index(median) - n / 2) <= 0.001 * n + 1


def test_declared_schema_and_landed_files(spark, folder, lines):
    conformed = jobs.conform_schema(spark, folder)
    assert conformed.count() > 0
    table = store.conform(jobs.clean_deals(spark, folder))
    assert table.dtypes == [(name, kind) for name, kind, _ in store.DECLARED_COLUMNS]
    counts = Counter(r.batch_id for r in lines)
    want = {}
    for r in landing_batches(spark, folder).collect():
        names = [n.strip() for n in r.header.removeprefix("\ufeff").split(",")]
        want[r.batch_id] = (counts[r.batch_id], len(names), names)
    assert {r[0]: r[1:] for r in rows_of(jobs.ingest_summary(spark, folder))} == want


def test_negative_and_zero_amounts_are_put_in(spark, folder, lines):
    rows = deal_rows(spark, folder)
    for inject, rate, ok in (
        (synth.inject_negative_amounts, 0.03, lambda v: -5000 <= float(v) <= -100), (synth.inject_zero_amounts, 0.02, lambda v: v == "0"),
    ):
        changed = inject(rows).exceptAll(rows).collect()
        assert all(ok(r.funding_amount) for r in changed)
        assert 0.5 * rate < len(changed) / len(lines) < 1.5 * rate
        rest = [c for c in rows.columns if c != "funding_amount"]
        assert same_rows(rows_of(inject(rows).select(rest)), rows_of(rows.select(rest)))


def test_stored_insights_and_sample_file(spark, folder):
    found = jobs.stored_table_insights(spark, folder).collect()
    assert len({r["query"] for r in found}) == 6
    want = jobs.sector_funding(spark, folder).toJSON().collect()
    assert sorted(r.result for r in found if r["query"] == "sector_funding") == sorted(want)
    sample = jobs.sample_deal_generation(spark, folder)
    assert set(DEAL_TEXT_COLUMNS) <= set(sample.columns)
    assert sorted(int(r.position) for r in sample.select("position").collect()) == list(range(1, sample.count() + 1))
    assert normalise_deals(sample).filter("funding_amount < 0").count() and normalise_deals(sample).filter("funding_amount = 0").count()


def test_syndicates_are_sought_among_investors_alone(spark, monkeypatch):
    deals = spark.createDataFrame([("Acme", "B"), ("Acme", "A"), ("Bolt", "B"), ("Bolt", "C"), ("Calm", "D"), (None, "E")], "company_name string, investor string")
    searched, search = [], networks.connected_components
    monkeypatch.setattr(networks, "connected_components", lambda links, *ends: searched.extend(links.collect()) or search(links, *ends))
    found = sorted(tuple(r) for r in networks.investor_syndicates(deals).collect())
    assert found == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]
    assert sorted(tuple(r) for r in searched) == [("A", "A"), ("B", "A"), ("B", "B"), ("C", "B"), ("D", "D")]
