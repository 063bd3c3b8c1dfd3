"""Each deal query, run by Spark, returns exactly what its DuckDB restatement returns."""

import pytest

from comparing import duckdb_rows, same_rows
from fundsift.operators import duckdb_sql
from fundsift.plans import jobs

CASES = {
    "clean_deals": jobs.clean_deals,
    "drop_duplicate_rows": jobs.drop_duplicate_rows,
    "drop_null_amounts": jobs.drop_null_amounts,
    "keep_positive_amounts": jobs.keep_positive_amounts,
    "sector_funding": jobs.sector_funding,
    "top_companies": jobs.top_companies,
    "company_leaderboard": jobs.company_leaderboard,
    "yearly_trend": jobs.yearly_trend,
    "sector_yearly_trend": jobs.sector_yearly_trend,
    "round_distribution": jobs.round_distribution,
    "top_investors": jobs.top_investors,
    "city_hotspots": jobs.city_hotspots,
    "records_per_sector": jobs.records_per_sector,
    "records_per_round": jobs.records_per_round,
    "missing_values": jobs.missing_values,
    "amount_validity_counts": jobs.amount_validity_counts,
    "amount_stats": jobs.amount_stats,
    "median_amount_by_sector": jobs.median_amount_by_sector,
    "deal_lookup": jobs.deal_lookup,
    "cleaning_funnel": jobs.cleaning_funnel,
    "duplicate_count": jobs.duplicate_count,
    "near_duplicate_deals": jobs.near_duplicate_deals,
    "unlisted_companies": jobs.unlisted_companies,
    "amount_outside_round_range": jobs.amount_outside_round_range,
    "late_deals": jobs.late_deals,
    "amount_format_profile": jobs.amount_format_profile,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, small_dir, name):
    got = [tuple(r) for r in CASES[name](spark, small_dir).collect()]
    want = duckdb_rows(small_dir, duckdb_sql.ORACLE_SQL[name])
    assert len(got) == len(want)
    assert same_rows(got, want), (got[:5], want[:5])


@pytest.mark.parametrize("name", ["clean_deals", "sector_funding", "round_distribution", "amount_stats", "median_amount_by_sector"])
def test_matches_duckdb_on_odd_rows(spark, name):
    from comparing import data_root

    odd = str(data_root().parent / "odd") if not (data_root() / "odd").exists() else str(data_root() / "odd")
    got = [tuple(r) for r in CASES[name](spark, odd).collect()]
    want = duckdb_rows(odd, duckdb_sql.ORACLE_SQL[name])
    assert same_rows(got, want), (got[:5], want[:5])
