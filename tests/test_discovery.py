"""What is learned from the deals, against plain Python that tries everything out."""

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from statistics import mean, median

import numpy as np
import pytest

from comparing import same_rows
from fundsift.operators import misspellings, round_order, sampling, value_formats
from fundsift.operators.cleaning import CLEAN_COLUMNS, CLEAN_SCHEMA

LINES = "batch_id bigint, line_no int, date string, funding_amount string"


def plain_date(text, day_first):
    if m := re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text, re.ASCII):
        y, mo, d = m.groups()
    elif m := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text, re.ASCII):
        d, mo, y = m.groups() if day_first else (m[2], m[1], m[3])
    else:
        return None
    try:
        return date(int(y), int(mo), int(d))
    except ValueError:
        return None


def plain_amount(text, mark):
    text = re.sub(r"[$₹€\s]", "", text)
    if mark == ",":
        text = text.translate(str.maketrans(".,", ",."))
    m = re.fullmatch(r"([+-]?)([\d,]*)(\.\d*)?([eE][+-]?\d+)?", text, re.ASCII)
    if not m or not re.search(r"\d", m[2] + (m[3] or "")):
        return None
    groups = m[2].split(",")
    threes = len(groups[0]) in (1, 2, 3) and all(len(g) == 3 for g in groups[1:])
    twos = len(groups[0]) in (1, 2) and all(len(g) == 2 for g in groups[1:-1]) and len(groups[-1]) == 3
    return float(text.replace(",", "")) + 0.0 if len(groups) == 1 or threes or twos else None


def test_values_are_read_as_their_feed_means_them(spark):
    dates = ["2021-8-9", "09/08/2021", "8/8/2021", "31/12/2020", "12/31/2020", "31/31/2020", "30/2/2021", "1/2/21", "x", None, " 09/08/2021 "]
    amounts = ["€1.234,56", "1,234.56", "1.234", "1,234", "9,00,000", "9.00.000", "12,34", "1,23,45", "-5", "1e3", "1.5e3", "NA", "", ".5", ",5", "1.2.3", "$ 7", "5,"]
    rng = np.random.default_rng(23)
    rows = []
    # Each feed is made up to have habits of its own: clear ones, mixed ones, or no clear value at all.
    habits = {1: (dates[:4], amounts[:1] + amounts[2:5]), 2: (dates[:5], amounts), 3: (["12/31/2020", "1/2/2021"], ["1,234.56", "1.234"]), 4: (["1/2/2021"], ["1,234"]), 5: (dates, amounts), 6: (["1/2/2021", "3/4/2020"], ["1.000"])}
    for batch, (some_dates, some_amounts) in habits.items():
        rows += [(batch, i, some_dates[i % len(some_dates)], some_amounts[int(rng.integers(len(some_amounts)))]) for i in range(40)]
    rows += [(7, 1, "1/2/2021", "1.000"), rows[0], rows[0]]
    feeds = [(1, "a"), (2, "b"), (3, None), (4, None), (5, "c"), (6, "a")]  # file 7 isn't registered
    batches = spark.createDataFrame(feeds, "batch_id bigint, feed string")
    lines = value_formats.with_feed(value_formats.readings(spark.createDataFrame(rows, LINES)), batches)
    found = value_formats.read_by_format(lines, value_formats.feed_formats(lines)).drop("feed").collect()

    source = {b: f or b for b, f in feeds} | {7: 7}
    read = [(source[b], b, n, *((plain(t, w) if t and t != "NA" else None) for plain, t, ways in (
        (plain_date, d and d.strip(), (True, False)), (plain_amount, a and a.strip(), (".", ","))) for w in ways)) for b, n, d, a in rows]
    want = []
    clear = defaultdict(Counter)
    for feed, _, _, *ways in read:
        for k in (0, 2):
            if (ways[k] is None) != (ways[k + 1] is None):
                clear[feed, k][ways[k] is None] += 1
    for feed, b, n, *ways in read:
        values, flags = [], []
        for k in (0, 2):
            one, other = ways[k : k + 2]
            counts, unclear = clear[feed, k], None not in (one, other) and one != other
            meant = next((way for way in (False, True) if counts[way] and counts[way] >= 0.9 * counts.total()), None)
            values.append((one if one is not None else other) if not unclear else None if meant is None else (other if meant else one))
            flags.append(unclear and meant is None)
        want.append((b, n, *values, *flags))
    assert same_rows([tuple(r) for r in found], want)
    assert {r.date_ambiguous for r in found} == {r.amount_ambiguous for r in found} == {True, False}


def one_error(a, b):
    a, b = a.lower(), b.lower()
    letters = set(a) | set(b)
    near = {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters} | {a[:i] + a[i + 1 :] for i in range(len(a))}
    near |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
    near |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return b in near


def test_no_misspelling_is_missed(spark):
    rng = np.random.default_rng(29)
    word = lambda n: "".join(rng.choice(list("abc é"), n)).strip().title() or "A"
    known = sorted({word(int(n)) for n in rng.integers(1, 9, 60)})
    deals = [(word(int(n)), float(i) + 0.005) for i, n in enumerate(rng.integers(1, 10, 400))] + [(None, 1.0)]
    names = misspellings.company_names(spark.createDataFrame(deals, "company_name string, funding_amount double"))
    registered = misspellings.registered_names(spark.createDataFrame([(k,) for k in known + ["NA"]], "company_name string"))
    likely = misspellings.likely_names(names, registered)
    meant = {name: [k for k in known if one_error(name, k)] for name in {n for n, _ in deals if n} - set(known)}
    assert {r.typed: r.meant for r in likely.collect()} == {n: m for n, m in meant.items() if m}
    groups = defaultdict(set)
    for name, to in meant.items():
        if len(to) == 1:
            groups[to[0]].add(name)
    found = {r.company_name: r for r in misspellings.misspelt_groups(names, registered, likely).collect()}
    assert groups and found.keys() == groups.keys()
    for company, errors in groups.items():
        own = [amount for name, amount in deals if name in errors | {company}]
        assert found[company].misspellings == sorted(errors) and found[company].deals == len(own)
        assert found[company].total_raised == pytest.approx(sum(own), abs=0.006)


def test_shortened_names_are_not_broadcast(spark, capsys):
    names = spark.createDataFrame([("Acme",), ("Acmee",)], "company_name string")
    misspellings.likely_names(names, names.limit(1)).explain()
    plan = capsys.readouterr().out
    assert any("SortMergeJoin [key" in line for line in plan.splitlines())


def made_up_rounds(spark, companies=60, most=9):
    rng = np.random.default_rng(31)
    rows = []
    for company in range(companies):
        for _ in range(int(rng.integers(1, most))):
            day, stage = date(2020, 1, int(rng.integers(1, 6))), int(rng.integers(1, 5))
            rows.append((f"C{company}", None, None, float(len(rows)), f"R{stage}", None, day, None, 2020))
    rows += [(None, None, None, 1.0, "R1", None, date(2020, 1, 1), None, 2020), ("C0", None, None, 1.0, "R1", None, None, None, None), ("C0", None, None, 1.0, "Other", None, date(2020, 1, 1), None, 2020)]
    rounds = spark.createDataFrame([(f"R{s}", s) for s in range(1, 5)], "round string, stage_order int")
    return rows, round_order.staged_deals(spark.createDataFrame(rows, CLEAN_SCHEMA), rounds)


def test_fewest_misplaced_deals_by_trying_all_sets(spark):
    rows, staged = made_up_rounds(spark)
    want = []
    for company in {r[0] for r in rows} - {None}:
        own = [r for r in rows if r[0] == company and r[6] and r[4] != "Other"]
        clash = [(i, j) for i, a in enumerate(own) for j, b in enumerate(own) if a[6] < b[6] and a[4] > b[4]]
        for size in range(len(own) + 1):
            sets = [s for s in combinations(range(len(own)), size) if all(i in s or j in s for i, j in clash)]
            if sets:
                break
        shares = Counter(i for s in sets for i in s)
        want += [(*own[i], int(own[i][4][1]), "misplaced" if n == len(sets) else "doubtful", size) for i, n in shares.items()]
    assert same_rows([tuple(r) for r in round_order.misplaced_deals(staged).collect()], want)
    assert round_order.misplaced_deals(staged.limit(0)).count() == 0


def test_only_companies_with_falling_rounds_are_searched_many_at_a_time(spark, capsys):
    _, staged = made_up_rounds(spark)
    round_order.misplaced_deals(staged).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "FlatMapGroupsInArrow" not in plan


def test_companies_that_go_on_to_a_later_round(spark):
    rows, staged = made_up_rounds(spark)
    waits = defaultdict(list)
    for company in {r[0] for r in rows} - {None}:
        own = [(r[4], r[6]) for r in rows if r[0] == company and r[6] and r[4] != "Other"]
        for name in {r for r, _ in own}:
            entered = min(d for r, d in own if r == name)
            waits[name].append(min(((d - entered).days for r, d in own if r > name and d > entered), default=None))
    want = [(r, 2020, len(w), len(m := [x for x in w if x is not None]), float(median(m)) if m else None) for r, w in waits.items()]
    assert same_rows([tuple(r) for r in round_order.round_graduation(staged).collect()], want)


def test_samples_have_exact_quotas_and_unbiased_totals(spark):
    rng = np.random.default_rng(37)
    amounts = rng.lognormal(3, 2, 400).round(2) + 0.01
    rows = [(f"C{i}", "A" if i % 4 else None, f"city{i % 3}", float(a), None, None, None, None, 2020) for i, a in enumerate(amounts)]
    rows += [("few", "B", None, 5.0, None, None, None, None, None)]
    deals = spark.createDataFrame(rows, CLEAN_SCHEMA).repartition(5).cache()
    totals = defaultdict(list)
    for seed in range(40):
        drawn = sampling.balanced_sample(deals, 20, seed).collect()
        assert Counter(r.sector for r in drawn) == {"A": 20, None: 20, "B": 1}
        assert all(r.weight >= 1 for r in drawn) and next(r.weight for r in drawn if r.sector == "B") == 1
        for city in ("city0", "city1", "city2"):
            totals[city].append(sum(r.weight * r.funding_amount for r in drawn if r.city == city and r.sector == "A"))
        totals["all"].append(sum(r.weight * r.funding_amount for r in drawn if r.sector == "A"))
    for part, found in totals.items():
        want = sum(r[3] for r in rows if r[1] == "A" and part in ("all", r[2]))
        assert mean(found) == pytest.approx(want, abs=4 * np.std(found) / 40**0.5 + 1e-6)
    assert np.std(totals["all"]) <= 1.3 * mean(totals["all"]) / 19**0.5
    again = sampling.balanced_sample(deals.repartition(2), 20, 39)
    assert same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in drawn]) and set(CLEAN_COLUMNS) < set(again.columns)
