"""The deal queries restated in DuckDB SQL, as an independent check of the Spark code.

Each constant is a complete query over the landed tables registered as views under
their own names (``deal_rows``, ``landing_batches``, ...).  Tests run them in DuckDB
and compare with the Spark results.  Money follows the same rule as the library:
amounts become exact 6-place decimals (through their shortest decimal text), and sums,
means, medians and millions are rounded half up in integer micro-units; the clean
amounts are all positive, so half up equals half away from zero.
"""

from __future__ import annotations

from fundsift.functions.text import NULL_TOKENS, WHITESPACE

_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _text(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE NULLIF(trim({c}, {_WS}), '') END"


def _title(v: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({v}, '[{_CASED}]+|[^{_CASED}]+'), "
        "lambda p: upper(p[1]) || lower(p[2:])), '')"
    )


# Landed lines normalised (batch_id, line_no kept), then de-duplicated, then filtered.
DEAL_CTES_SQL = f"""
texts AS (
  SELECT batch_id, line_no, funding_amount AS raw_amount,
    {_text('company_name')} AS t_company, {_text('sector')} AS t_sector, {_text('city')} AS t_city,
    {_text('funding_amount')} AS t_amount, {_text('round')} AS t_round, {_text('investor')} AS t_investor,
    {_text('date')} AS t_date, {_text('country')} AS t_country
  FROM deal_rows
),
parsed AS (
  SELECT batch_id, line_no, raw_amount, t_amount,
    {_title('t_company')} AS company_name, {_title('t_sector')} AS sector, {_title('t_city')} AS city,
    CASE WHEN regexp_full_match(translate(t_amount, '$₹,' || {_WS}, ''), '{_NUMBER}')
         THEN TRY_CAST(translate(t_amount, '$₹,' || {_WS}, '') AS DOUBLE) END AS amount_read,
    {_title('t_round')} AS round, t_investor AS investor,
    CASE WHEN regexp_full_match(t_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
         THEN CAST(try_strptime(t_date, '%Y-%m-%d') AS DATE) END AS date,
    {_title('t_country')} AS country
  FROM texts
),
norm AS (
  SELECT batch_id, line_no, raw_amount, t_amount, company_name, sector, city,
    CASE WHEN abs(amount_read) < 1e22 THEN amount_read + 0.0 END AS funding_amount,
    round, investor, date, country, CAST(year(date) AS INTEGER) AS year
  FROM parsed
),
dedup AS (
  SELECT DISTINCT company_name, sector, city, funding_amount, round, investor, date, country, year FROM norm
),
clean AS (
  SELECT *, CAST(CAST(CAST(funding_amount AS VARCHAR) AS DECIMAL(28,6)) * 1000000 AS HUGEINT) AS micros
  FROM dedup WHERE funding_amount > 0
)
"""


def _with(body: str) -> str:
    return "WITH " + DEAL_CTES_SQL.strip() + "\n" + body.strip()


def _cents(micros_sum: str) -> str:
    return f"CAST((({micros_sum}) + 5000) // 10000 AS DOUBLE) / 100.0"


def _mean(micros_sum: str, n: str) -> str:
    return f"CAST((2 * ({micros_sum}) + ({n}) * 10000) // (2 * ({n}) * 10000) AS DOUBLE) / 100.0"


CLEAN_COLUMNS_SQL = "company_name, sector, city, funding_amount, round, investor, date, country, year"

CLEAN_DEALS_SQL = _with(f"SELECT {CLEAN_COLUMNS_SQL} FROM clean")
DROP_DUPLICATE_ROWS_SQL = _with("SELECT * FROM dedup")
DROP_NULL_AMOUNTS_SQL = _with("SELECT * FROM dedup WHERE funding_amount IS NOT NULL")
KEEP_POSITIVE_AMOUNTS_SQL = _with("SELECT * FROM dedup WHERE funding_amount > 0")

SECTOR_FUNDING_SQL = _with(f"""
SELECT sector, CAST(count(*) AS BIGINT) AS deals,
       {_cents('sum(micros)')} AS total_funding, {_mean('sum(micros)', 'count(*)')} AS avg_funding
FROM clean GROUP BY sector ORDER BY total_funding DESC, sector NULLS LAST
""")

TOP_COMPANIES_SQL = _with(f"""
SELECT company_name, sector, {_cents('sum(micros)')} AS total_raised
FROM clean GROUP BY company_name, sector
ORDER BY total_raised DESC, company_name NULLS LAST, sector NULLS LAST LIMIT 15
""")

COMPANY_LEADERBOARD_SQL = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY total_raised DESC, company_name NULLS LAST, sector NULLS LAST) AS INTEGER) AS rank,
       company_name, sector, total_raised
FROM (SELECT company_name, sector, {_cents('sum(micros)')} AS total_raised FROM clean GROUP BY company_name, sector)
ORDER BY rank LIMIT 10
""")

YEARLY_TREND_SQL = _with("""
SELECT year, CAST(count(*) AS BIGINT) AS deals,
       CAST((sum(micros) + 5000000000) // 10000000000 AS DOUBLE) / 100.0 AS total_usd_m
FROM clean WHERE year IS NOT NULL GROUP BY year ORDER BY year
""")

SECTOR_YEARLY_TREND_SQL = _with(f"""
SELECT sector, year, CAST(count(*) AS BIGINT) AS deals, {_cents('sum(micros)')} AS total_funding
FROM clean WHERE year IS NOT NULL GROUP BY sector, year
""")

ROUND_DISTRIBUTION_SQL = _with(f"""
SELECT round, CAST(count(*) AS BIGINT) AS deals, {_mean('sum(micros)', 'count(*)')} AS avg_funding
FROM clean GROUP BY round ORDER BY avg_funding DESC, round NULLS LAST
""")

TOP_INVESTORS_SQL = _with(f"""
SELECT investor, CAST(count(*) AS BIGINT) AS deals, {_cents('sum(micros)')} AS total_deployed
FROM clean WHERE investor IS NOT NULL GROUP BY investor
ORDER BY deals DESC, investor LIMIT 10
""")

CITY_HOTSPOTS_SQL = _with("""
SELECT city, CAST(count(*) AS BIGINT) AS deals
FROM clean WHERE city IS NOT NULL GROUP BY city ORDER BY deals DESC, city LIMIT 10
""")

RECORDS_PER_SECTOR_SQL = _with("""
SELECT sector, CAST(count(*) AS BIGINT) AS records,
       CAST(row_number() OVER (ORDER BY count(*) DESC, sector) AS INTEGER) AS rank
FROM clean WHERE sector IS NOT NULL GROUP BY sector
""")

RECORDS_PER_ROUND_SQL = _with("""
SELECT round, CAST(count(*) AS BIGINT) AS records,
       CAST(row_number() OVER (ORDER BY count(*) DESC, round) AS INTEGER) AS rank
FROM clean WHERE round IS NOT NULL GROUP BY round
""")

MISSING_VALUES_SQL = _with(f"""
SELECT column_name, nulls FROM (UNPIVOT (SELECT {", ".join(f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}" for c in CLEAN_COLUMNS_SQL.split(", "))} FROM clean)
ON {CLEAN_COLUMNS_SQL} INTO NAME column_name VALUE nulls)
""")

AMOUNT_VALIDITY_COUNTS_SQL = _with("""
SELECT CAST(count_if(funding_amount IS NULL) AS BIGINT) AS null_amounts,
       CAST(count_if(funding_amount <= 0) AS BIGINT) AS invalid_amounts,
       CAST(count_if(funding_amount < 0) AS BIGINT) AS negative_amounts,
       CAST(count_if(funding_amount = 0) AS BIGINT) AS zero_amounts
FROM dedup
""")

AMOUNT_STATS_SQL = _with(f"""
SELECT {_cents('min(micros)')} AS min_amount, {_cents('max(micros)')} AS max_amount,
       {_mean('sum(micros)', 'count(*)')} AS mean_amount,
       CAST((max(CASE WHEN rn = (n + 1) // 2 THEN micros END) + max(CASE WHEN rn = n // 2 + 1 THEN micros END) + 10000)
            // 20000 AS DOUBLE) / 100.0 AS median_amount
FROM (SELECT micros, row_number() OVER (ORDER BY micros) AS rn, count(*) OVER () AS n FROM clean)
""")

MEDIAN_AMOUNT_BY_SECTOR_SQL = _with("""
SELECT sector, CAST(count(*) AS BIGINT) AS deals,
       CAST((max(CASE WHEN rn = (n + 1) // 2 THEN micros END) + max(CASE WHEN rn = n // 2 + 1 THEN micros END) + 10000)
            // 20000 AS DOUBLE) / 100.0 AS median_amount
FROM (SELECT sector, micros, row_number() OVER (PARTITION BY sector ORDER BY micros) AS rn,
             count(*) OVER (PARTITION BY sector) AS n FROM clean)
GROUP BY sector
""")

DEAL_LOOKUP_SQL = _with(f"""
SELECT {CLEAN_COLUMNS_SQL} FROM clean WHERE sector = 'Fintech' AND year = 2021 AND round = 'Seed'
""")

CLEANING_FUNNEL_SQL = _with("""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM deal_rows) AS rows_in,
       (SELECT CAST(count(*) AS BIGINT) FROM deal_rows) - (SELECT CAST(count(*) AS BIGINT) FROM dedup) AS duplicates_removed,
       (SELECT CAST(count_if(funding_amount IS NULL) AS BIGINT) FROM dedup) AS null_amounts_removed,
       (SELECT CAST(count_if(funding_amount <= 0) AS BIGINT) FROM dedup) AS non_positive_removed,
       (SELECT CAST(count(*) AS BIGINT) FROM clean) AS rows_out
""")

DUPLICATE_COUNT_SQL = _with("""
SELECT (SELECT count(*) FROM deal_rows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM deal_rows)) AS exact_repeats,
       (SELECT count(*) FROM deal_rows) - (SELECT count(*) FROM dedup) AS normalised_duplicates
""")


NEAR_DUPLICATE_DEALS_SQL = _with("""
SELECT company_name, round, date, investor, CAST(count(*) AS BIGINT) AS rows,
       min(funding_amount) AS min_amount, max(funding_amount) AS max_amount
FROM clean WHERE company_name IS NOT NULL AND date IS NOT NULL
GROUP BY company_name, round, date, investor HAVING count(*) >= 2
""")

UNLISTED_COMPANIES_SQL = _with(f"""
SELECT company_name, CAST(count(*) AS BIGINT) AS deals, {_cents('sum(micros)')} AS total_funding
FROM clean
WHERE company_name IS NOT NULL
  AND company_name NOT IN (
    SELECT {_title(_text('company_name'))} FROM company_directory WHERE {_text('company_name')} IS NOT NULL)
GROUP BY company_name
""")

AMOUNT_OUTSIDE_ROUND_RANGE_SQL = _with("""
SELECT r.round, CAST(count(c.round) AS BIGINT) AS deals,
       CAST(count_if(c.funding_amount < r.min_amount) AS BIGINT) AS below,
       CAST(count_if(c.funding_amount > r.max_amount) AS BIGINT) AS above,
       CAST(count_if(c.funding_amount BETWEEN r.min_amount AND r.max_amount) AS BIGINT) AS inside
FROM round_ranges r LEFT JOIN clean c ON c.round = r.round
GROUP BY r.round
""")

LATE_DEALS_SQL = _with("""
SELECT b.batch_id,
       CAST(count(n.date) AS BIGINT) AS dated_lines,
       CAST(count_if(date_diff('day', n.date, CAST(b.arrived_at AS DATE)) > 365) AS BIGINT) AS late_lines,
       CAST(count_if(date_diff('day', n.date, CAST(b.arrived_at AS DATE)) < 0) AS BIGINT) AS future_lines,
       CAST(max(date_diff('day', n.date, CAST(b.arrived_at AS DATE))) AS INTEGER) AS max_lag_days
FROM landing_batches b LEFT JOIN (SELECT batch_id, date FROM norm WHERE date IS NOT NULL) n ON n.batch_id = b.batch_id
GROUP BY b.batch_id
""")

AMOUNT_FORMAT_PROFILE_SQL = _with("""
SELECT CASE WHEN contains(raw_amount, '₹') THEN '₹' WHEN contains(raw_amount, '$') THEN '$' ELSE 'none' END AS symbol,
       CASE WHEN t_amount IS NULL THEN 'missing' WHEN funding_amount IS NULL THEN 'unreadable'
            WHEN funding_amount > 0 THEN 'positive' WHEN funding_amount = 0 THEN 'zero' ELSE 'negative' END AS outcome,
       CAST(count(*) AS BIGINT) AS lines
FROM norm GROUP BY ALL
""")

# Query name -> oracle SQL.
ORACLE_SQL = {
    "clean_deals": CLEAN_DEALS_SQL,
    "drop_duplicate_rows": DROP_DUPLICATE_ROWS_SQL,
    "drop_null_amounts": DROP_NULL_AMOUNTS_SQL,
    "keep_positive_amounts": KEEP_POSITIVE_AMOUNTS_SQL,
    "sector_funding": SECTOR_FUNDING_SQL,
    "top_companies": TOP_COMPANIES_SQL,
    "company_leaderboard": COMPANY_LEADERBOARD_SQL,
    "yearly_trend": YEARLY_TREND_SQL,
    "sector_yearly_trend": SECTOR_YEARLY_TREND_SQL,
    "round_distribution": ROUND_DISTRIBUTION_SQL,
    "top_investors": TOP_INVESTORS_SQL,
    "city_hotspots": CITY_HOTSPOTS_SQL,
    "records_per_sector": RECORDS_PER_SECTOR_SQL,
    "records_per_round": RECORDS_PER_ROUND_SQL,
    "missing_values": MISSING_VALUES_SQL,
    "amount_validity_counts": AMOUNT_VALIDITY_COUNTS_SQL,
    "amount_stats": AMOUNT_STATS_SQL,
    "median_amount_by_sector": MEDIAN_AMOUNT_BY_SECTOR_SQL,
    "deal_lookup": DEAL_LOOKUP_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "near_duplicate_deals": NEAR_DUPLICATE_DEALS_SQL,
    "unlisted_companies": UNLISTED_COMPANIES_SQL,
    "amount_outside_round_range": AMOUNT_OUTSIDE_ROUND_RANGE_SQL,
    "late_deals": LATE_DEALS_SQL,
    "amount_format_profile": AMOUNT_FORMAT_PROFILE_SQL,
}
