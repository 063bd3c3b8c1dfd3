"""Linked reports, mistyped amounts, steady periods, influence, dependencies and invented deals, against
plain Python and against errors put in by the tests."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from comparing import same_frames
from fundsift.operators import feed_history, influence, lifelike
from fundsift.operators.cleaning import CLEAN_COLUMNS
from fundsift.plans import jobs


def test_periods_start_where_quality_changes():
    rng = np.random.default_rng(41)
    lines = rng.integers(100, 9_000, 30)
    steady = rng.normal(0.19, 0.02, 30) + (rng.uniform(size=30) < 0.1) * 0.3
    weight = lines / (lines + feed_history.HALF_WEIGHT_LINES)
    split = [len(feed_history.period_starts(steady[order], weight[order])) > 1 for order in (rng.permutation(30) for _ in range(150))]
    assert np.mean(split) <= 0.05
    near = []
    for _ in range(60):
        at = int(rng.integers(10, 21))
        order = rng.permutation(30)
        starts = feed_history.period_starts(steady[order] + 0.2 * (np.arange(30) >= at), weight[order])
        near.append(any(abs(start - at) <= 2 for start in starts[1:]))
    assert np.mean(near) >= 0.9


def test_every_file_is_in_one_period(spark, small_dir):
    line = lambda batch, n, amount: (batch, n, f"C{n}", "s", "c", amount, "Seed", "i", "2020-01-01", "x")
    rows = [line(batch, n % 15, "5" if batch < 12 or n % 3 else None) for batch in range(24) for n in range(30)]
    frame = spark.createDataFrame(rows, "batch_id bigint, line_no int, company_name string, sector string, city string, funding_amount string, round string, investor string, date string, country string")
    batches = [(b, "a", datetime(2020, 1, 1) + timedelta(days=b)) for b in range(25)] + [(99, None, datetime(2020, 1, 1))]
    found = feed_history.quality_periods(frame, spark.createDataFrame(batches, "batch_id bigint, feed string, arrived_at timestamp")).orderBy("first_batch_id").collect()
    assert [tuple(r)[:5] for r in found] == [("a", 0, 11, 12, 360), ("a", 12, 23, 12, 360)]
    # Each file has 15 deals, each on two lines; from file 12 on five of them have no amount.
    assert [r.issues_per_line for r in found] == [0.5, 20 / 30]


def test_influence_equals_solving_the_whole_matrix(spark):
    rng = np.random.default_rng(43)
    counts = np.maximum(rng.poisson(0.2, (25, 60)), 0)
    counts[np.arange(25), np.arange(25)] += 1
    rows = [(int(i), f"I{i}", f"C{c}", int(counts[i, c])) for i, c in zip(*counts.nonzero())]
    backed = spark.createDataFrame(rows, "investor_id bigint, investor_name string, company_name string, deals bigint")
    used = counts[:, counts.sum(axis=0) > 0]
    walk = (used / used.sum(axis=1, keepdims=True)) @ (used / used.sum(axis=0)).T
    want = np.linalg.solve(np.eye(25) - 0.85 * walk.T, np.full(25, 0.15 / 25))
    found = {r.investor_id: r for r in influence.investor_influence(backed).collect()}
    assert np.allclose([found[i].influence for i in range(25)], want, atol=1e-12)
    assert [found[i].companies for i in range(25)] == (counts > 0).sum(axis=1).tolist()
    assert influence.investor_influence(backed.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [None, 10, 900])
def test_invented_deals_look_like_real_ones(spark, small_dir, rows):
    deals = jobs.clean_deals(spark, small_dir).limit(400).cache()
    found = lifelike.lifelike_deals(deals, rows, seed=5).cache()
    made, real = found.collect(), deals.collect()
    assert len(made) == (rows or len(real)) and all(r.funding_amount > 0 and round(r.funding_amount, 2) == r.funding_amount for r in made)
    for column in ("company_name", "sector", "city", "round", "investor", "date", "country"):
        assert {r[column] for r in made} <= {r[column] for r in real}
    linked = lambda r: (r.sector, r.city, r.round, len(str(int(r.funding_amount))))
    if rows is None:
        assert Counter(map(linked, made)) == Counter(map(linked, real))
    old = {(r.sector, r.city, r.round, r.funding_amount) for r in real}
    assert sum((r.sector, r.city, r.round, r.funding_amount) in old for r in made) <= 0.01 * len(made)
    assert same_frames(found, lifelike.lifelike_deals(deals.repartition(3), rows, seed=5))
