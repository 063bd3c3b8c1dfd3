"""Operators checked against brute-force Python versions, exact round trips and laws."""

import collections
import random

from pyspark.sql import functions as F

from comparing import same_frames
from fundsift.operators import cleaning, graph, quality, quantiles, sketches
from fundsift.plans import jobs

DEAL = "company_name string, sector string, city string, funding_amount string, round string, investor string, date string, country string"


def _raw(spark, rows):
    cols = "batch_id bigint, line_no int, " + DEAL
    return spark.createDataFrame(rows, cols)


def test_dedup_after_normalising_and_funnel_order(spark):
    # Made-up lines: equal once normalised, identical zero-amount pair, a case-only investor variant.
    rows = [
        (1, 1, "acme", "fin", "x", "$1,000", "seed", "VC", "2020-1-5", "c"),
        (1, 2, " ACME ", "FIN", "x", "₹1000", "SEED", "VC", "2020-01-05", "c"),
        (1, 3, "acme", "fin", "x", "$1,000", "seed", "vc", "2020-1-5", "c"),
        (1, 4, "b", "s", "y", "0", "a", "i", "2020-1-1", "c"),
        (1, 5, "b", "s", "y", "0", "a", "i", "2020-1-1", "c"),
        (1, 6, "c", "s", "y", "", "a", "i", "bad", "c"),
    ]
    raw = _raw(spark, rows)
    clean = cleaning.clean_deals(raw).collect()
    assert len(clean) == 2
    funnel = cleaning.cleaning_funnel(raw).first().asDict()
    assert funnel == {"rows_in": 6, "duplicates_removed": 2, "null_amounts_removed": 1,
                      "non_positive_removed": 1, "rows_out": 2}


def test_exact_median_matches_python(spark):
    rnd = random.Random(7)
    data = [("a", round(rnd.uniform(1, 1000), 2)) for _ in range(301)] + [("b", 5430585.0), ("b", 5813356.89)]
    data += [(None, 2.0), (None, 4.0), ("c", 1.0)] + [("d", 3.0)] * 50
    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: r.median_amount for r in quantiles.exact_median(df, "v", ("g",)).collect()}
    from decimal import Decimal, ROUND_HALF_UP

    def med(vals):
        s = sorted(Decimal(str(v)) for v in vals)
        n = len(s)
        m = s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2
        return float(m.quantize(Decimal("0.01"), ROUND_HALF_UP))

    groups = collections.defaultdict(list)
    for g, v in data:
        groups[g].append(v)
    assert got == {g: med(v) for g, v in groups.items()}
    assert got["b"] == 5621970.95


def test_exact_median_refines_large_groups(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "EXACT_ROWS", 10)
    monkeypatch.setattr(quantiles, "BUCKETS", 4)
    rnd = random.Random(3)
    vals = [round(rnd.uniform(0, 100), 2) for _ in range(500)] + [50.0] * 100
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = quantiles.exact_median(df, "v").first()
    s = sorted(vals)
    assert got.median_amount == round((s[299] + s[300]) / 2 + 1e-9, 2)
    assert got.deals == 600


def test_exact_median_compares_values_in_their_own_type(spark, monkeypatch):
    stored, keep = [], quantiles.checkpointed
    monkeypatch.setattr(quantiles, "checkpointed", lambda df: stored.append(df.schema) or keep(df))
    df = spark.createDataFrame([(0.1,), (0.2,), (None,), (7.0,), (0.25,)], "v double")
    assert quantiles.exact_median(df, "v").first().asDict() == {"deals": 4, "median_amount": 0.23}
    assert stored[0]["_m"].dataType.typeName() == "double"


def test_exact_median_empty(spark):
    df = spark.createDataFrame([], "v double")
    assert quantiles.exact_median(df, "v").first().asDict() == {"deals": 0, "median_amount": None}


def test_quality_report_one_bad_date_costs_three(spark):
    rows = [("A", "S", "C", 10.0, "R", "I", None, "X"), ("B", "S", "C", 20.0, "R", "I", None, "X")]
    df = spark.createDataFrame(rows, "company_name string, sector string, city string, funding_amount double, round string, investor string, date date, country string")
    df = df.withColumn("date", F.when(F.col("company_name") == "A", F.lit(None).cast("date")).otherwise(F.lit("2020-01-01").cast("date")))
    df = df.withColumn("year", F.year("date"))
    rep = quality.quality_report(df).first()
    assert rep.issues == 3 and rep.quality_score == 97 and rep.status == "WARN"
    empty = quality.quality_report(df.limit(0)).first()
    assert empty.total_records == 0 and empty.quality_score == 100 and empty.status == "PASS"
    assert empty.funding_stats.median is None


def test_connected_components_vs_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(50)] + [(i, i + 1) for i in range(100, 130)]
    got = {r.vertex: r.component for r in graph.connected_components(spark.createDataFrame(edges, "src int, dst int")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = collections.defaultdict(set)
    for v in {x for e in edges for x in e}:
        comps[find(v)].add(v)
    want = {v: min(c) for c in comps.values() for v in c}
    assert got == want


def test_heavy_hitters(spark):
    vals = ["a"] * 300 + ["b"] * 120 + ["c"] * 11 + [f"x{i}" for i in range(569)]
    df = spark.createDataFrame([(v,) for v in vals], "investor string")
    got = {r.investor: r.deals for r in sketches.heavy_hitters(df, "investor", 0.005).collect()}
    assert got["a"] == 300 and got["b"] == 120 and got["c"] == 11
    assert all(v >= 5 for v in got.values())


def test_approx_quantiles_rank_error(spark, small_dir):
    res = jobs.approx_amount_quantiles(spark, small_dir).collect()
    clean = jobs.clean_deals(spark, small_dir).select("round", "funding_amount").collect()
    by_round = collections.defaultdict(list)
    for r in clean:
        by_round[r.round].append(r.funding_amount)
    for r in res:
        vals = by_round[r.round]
        n = len(vals)
        assert r.deals == n
        for q, x in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            assert sum(v <= x for v in vals) >= (q - 0.01) * n
            assert sum(v < x for v in vals) <= (q + 0.01) * n


def test_batch_funnel_sums_to_cleaning_funnel(spark, small_dir):
    per_file = jobs.batch_cleaning_funnel(spark, small_dir).agg(*[F.sum(c).alias(c) for c in
                                                                  ("lines", "duplicates", "null_amounts", "non_positive", "kept")]).first()
    funnel = jobs.cleaning_funnel(spark, small_dir).first()
    assert (per_file.lines, per_file.duplicates, per_file.null_amounts, per_file.non_positive, per_file.kept) == \
        (funnel.rows_in, funnel.duplicates_removed, funnel.null_amounts_removed, funnel.non_positive_removed, funnel.rows_out)
    reasons = collections.Counter(r.reason for r in jobs.rejected_row_quarantine(spark, small_dir).collect())
    assert reasons == {"duplicate": funnel.duplicates_removed, "null_amount": funnel.null_amounts_removed,
                       "non_positive_amount": funnel.non_positive_removed}


def test_unlisted_lines_normalise_to_clean_deals(spark, small_dir):
    from fundsift.operators import lineage
    from fundsift.sources import tables

    rows, batches = tables.deal_rows(spark, small_dir), tables.landing_batches(spark, small_dir)
    out = lineage.line_outcomes(rows, batches).filter(F.col("first") & (F.col("outcome") == "kept"))
    lines = rows.distinct().join(out, ["batch_id", "line_no"], "left_semi")
    kept = cleaning.normalise_deals(lines).select(*cleaning.CLEAN_COLUMNS)
    clean = jobs.clean_deals(spark, small_dir)
    assert kept.count() == clean.count() and kept.exceptAll(clean).count() == 0


def test_surrogate_ids_dense_and_stable(spark, small_dir):
    a = jobs.surrogate_deal_ids(spark, small_dir)
    ids = sorted(r.id for r in a.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))
    b = jobs.surrogate_deal_ids(spark, small_dir)
    assert same_frames(a, b)
    assert same_frames(a.drop("id"), jobs.clean_deals(spark, small_dir))


def test_shuffle_rows_is_a_permutation(spark, small_dir):
    from fundsift.sources import tables

    raw = tables.deal_rows(spark, small_dir)
    shuffled = jobs.shuffle_rows(spark, small_dir)
    assert sorted(r.position for r in shuffled.select("position").collect()) == list(range(1, raw.count() + 1))
    assert same_frames(shuffled.drop("position"), raw)
    again = jobs.shuffle_rows(spark, small_dir)
    assert same_frames(shuffled, again)


def test_injections_keep_rows_and_rates(spark, mid_dir):
    from fundsift.operators import synth
    from fundsift.sources import tables

    raw = tables.deal_rows(spark, mid_dir)
    n = raw.count()
    blanks = synth.inject_blank_amounts(raw).filter(F.col("funding_amount") == "").count()
    base_blanks = raw.filter(F.col("funding_amount") == "").count()
    assert abs((blanks - base_blanks) / n - 0.08) < 0.01 + base_blanks / n
    dup = synth.inject_duplicate_rows(raw)
    assert abs((dup.count() - n) / n - 0.05) < 0.01
    assert dup.exceptAll(raw).exceptAll(raw).count() == 0
    zeros = synth.inject_zero_amounts(raw)
    assert zeros.count() == n


def test_render_messy_amounts_round_trip(spark, small_dir):
    from fundsift.functions.money import parse_money

    out = jobs.render_messy_amounts(spark, small_dir).withColumn("back", parse_money("rendered"))
    for r in out.collect():
        if r.style == "plain":
            assert r.back == r.funding_amount
        elif r.style == "dollar_units":
            assert r.back == float(int(r.funding_amount))
        else:
            assert abs(r.back - r.funding_amount) <= 0.005 + 1e-6 * abs(r.funding_amount)


def test_generate_deals_bounds_and_repeatable(spark, small_dir):
    gen = jobs.generate_deals(spark, small_dir)
    ranges = {r.round: (r.min_amount, r.max_amount) for r in spark.read.parquet(f"{small_dir}/round_ranges.parquet").collect()}
    rows = gen.collect()
    assert rows and all(ranges[r.round][0] <= r.funding_amount <= ranges[r.round][1] for r in rows)
    assert all(2018 <= r.date.year <= 2024 for r in rows)
    assert same_frames(gen, jobs.generate_deals(spark, small_dir))


def test_sector_imputation_holdout_accuracy(spark, mid_dir):
    from fundsift.operators import imputation
    from fundsift.sources import tables
    from fundsift.functions.hashing import uniform

    clean = jobs.clean_deals(spark, mid_dir).filter(F.col("sector").isNotNull())
    hidden_flag = uniform(5, "holdout", *cleaning.CLEAN_COLUMNS) < 0.2
    marked = clean.withColumn("_hide", hidden_flag).withColumn("true_sector", F.col("sector"))
    masked = marked.withColumn("sector", F.when(F.col("_hide"), F.lit(None)).otherwise(F.col("sector")))
    lookups = imputation.fit_sector_lookups(masked.filter(~F.col("_hide")).drop("_hide", "true_sector"),
                                            tables.company_directory(spark, mid_dir))
    preds = imputation.predict_sector(masked.filter(F.col("_hide")), lookups)
    truth = masked.filter(F.col("_hide")).select(*cleaning.CLEAN_COLUMNS, "true_sector")
    joined = preds.join(truth, [preds[c].eqNullSafe(truth[c]) for c in cleaning.CLEAN_COLUMNS])
    acc = joined.agg(F.avg((F.col("predicted_sector") == F.col("true_sector")).cast("double"))).first()[0]
    assert acc >= 0.85


def test_csv_export_round_trip(spark, small_dir):
    back = jobs.clean_csv_export(spark, small_dir)
    clean = jobs.clean_deals(spark, small_dir)
    assert back.count() == clean.count() and back.exceptAll(clean).count() == 0


def test_partitioned_store_prunes_year(spark, small_dir):
    back = jobs.partitioned_deal_store(spark, small_dir)
    assert same_frames(back, jobs.clean_deals(spark, small_dir))
    plan = back.filter(F.col("year") == 2021)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_run_history_two_records(spark, small_dir):
    hist = jobs.run_history_append(spark, small_dir).orderBy("id").collect()
    n = jobs.clean_deals(spark, small_dir).count()
    assert [r.id for r in hist] == [1, 2] and all(r.rows_loaded == n for r in hist)
    assert hist[0].run_at <= hist[1].run_at


def test_incremental_merge_equals_clean_deals(spark, small_dir):
    merged = jobs.incremental_deal_merge(spark, small_dir)
    clean = jobs.clean_deals(spark, small_dir)
    assert merged.count() == clean.count() and merged.exceptAll(clean).count() == 0


def test_header_check(spark):
    from fundsift.sources.headers import header_check

    # Made-up headers: byte-order mark, upper case, missing sector, an extra column.
    rows = [(1, "﻿company_name,sector,city,funding_amount,round,investor,date,country"),
            (2, "COMPANY_NAME,SECTOR,CITY,FUNDING_AMOUNT,ROUND,INVESTOR,DATE,COUNTRY"),
            (3, "company_name, city ,funding_amount,round,investor,date,country,notes")]
    got = {r.batch_id: r for r in header_check(spark.createDataFrame(rows, "batch_id bigint, header string")).collect()}
    assert got[1].schema_ok and got[1].missing_columns == [] and got[1].extra_columns == []
    assert not got[2].schema_ok and len(got[2].missing_columns) == 5
    assert got[3].missing_columns == ["sector"] and got[3].extra_columns == ["notes"] and got[3].column_count == 8


def test_cleaning_plan_stays_in_the_jvm(spark, small_dir):
    plan = jobs.clean_deals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CollectMetrics" in plan
    assert "regexp" not in plan.split("CollectMetrics")[0].lower()
