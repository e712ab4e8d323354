"""Reference SQL (DuckDB dialect) stating what the jobs return, over the raw tables registered
as views under their own names. Calendar dates of instants are taken in UTC explicitly, so the
statements do not depend on the session time zone.

The statements are written independently of the Spark plans, row by row from the rules of each
job, so that tests can compare the two. Shared steps are kept as CTE fragments below.
"""

from __future__ import annotations

# Latest row per company id (NULL ids as one group).
LATEST_COMPANY_ROWS = """
latest_company_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY company_id
      ORDER BY load_seq DESC NULLS LAST, loaded_at DESC NULLS LAST, ticker ASC NULLS LAST,
               company_name ASC NULLS LAST, sector ASC NULLS LAST, industry ASC NULLS LAST) AS rn
    FROM company_info) WHERE rn = 1)"""

# The silver company table: cleansed latest rows that pass the key and length rules.
SILVER_COMPANIES = LATEST_COMPANY_ROWS + """,
cleansed_companies AS (
  SELECT company_id, ticker, trim(company_name, ' ') AS company_name,
    CASE lower(trim(sector, ' ')) WHEN 'tech' THEN 'Technology' WHEN 'fin' THEN 'Financials'
         ELSE trim(sector, ' ') END AS sector,
    CASE lower(trim(industry, ' ')) WHEN 's&s' THEN 'Software & Services'
         ELSE trim(industry, ' ') END AS industry
  FROM latest_company_rows),
silver_companies AS (
  SELECT * FROM cleansed_companies
  WHERE company_id IS NOT NULL AND ticker IS NOT NULL AND length(ticker) <= 10
    AND coalesce(length(company_name), 0) <= 100 AND coalesce(length(sector), 0) <= 50
    AND coalesce(length(industry), 0) <= 50)"""

# Report rows with the quarter end derived from the label.
DATED_REPORTS = """
labelled_reports AS (
  SELECT *, trim(fiscal_period, ' ') AS _t FROM fin_reports),
dated_reports AS (
  SELECT * EXCLUDE (_t, _qn),
    CASE WHEN _qn IS NOT NULL AND regexp_full_match(right(_t, 4), '[0-9]{4}') AND length(_t) >= 4
         THEN last_day(make_date(CAST(right(_t, 4) AS INTEGER), _qn * 3, 1)) END AS fiscal_eoq
  FROM (SELECT *, CASE WHEN upper(_t) LIKE 'I Q%' THEN 1 WHEN upper(_t) LIKE 'II Q%' THEN 2
                       WHEN upper(_t) LIKE 'III Q%' THEN 3 WHEN upper(_t) LIKE 'IV Q%' THEN 4 END AS _qn
        FROM labelled_reports))"""

# The silver report table: typed rows that pass the label-length and overflow rules.
SILVER_REPORTS = DATED_REPORTS + """,
rounded_reports AS (
  SELECT company_id, fiscal_period, fiscal_eoq,
    round(coalesce(revenue_pln_mln, 0), 2) AS r, round(net_income_pln_mln, 2) AS n,
    round(ebitda_pln_mln, 2) AS e, round(ebit_pln_mln, 2) AS b
  FROM dated_reports),
silver_reports AS (
  SELECT company_id, fiscal_period, fiscal_eoq,
    TRY_CAST(r AS DECIMAL(10,2)) AS revenue_pln_mln, TRY_CAST(n AS DECIMAL(10,2)) AS net_income_pln_mln,
    TRY_CAST(e AS DECIMAL(10,2)) AS ebitda_pln_mln, TRY_CAST(b AS DECIMAL(10,2)) AS ebit_pln_mln
  FROM rounded_reports
  WHERE coalesce(length(fiscal_period), 0) <= 10 AND abs(r) < 100000000
    AND coalesce(abs(n) < 100000000, true) AND coalesce(abs(e) < 100000000, true)
    AND coalesce(abs(b) < 100000000, true))"""

# Daily quotes: the latest delivery per company and strictly parsed session date.
DAILY_QUOTES = """
dated_quotes AS (
  SELECT *, CASE WHEN regexp_full_match(fiscal_period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(fiscal_period, '%Y-%m-%d') AS DATE) END AS session_date
  FROM key_metrics),
daily_quotes AS (
  SELECT company_id, session_date, stock_price_open, stock_price_min, stock_price_max,
         stock_price_close, feed, delivered_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY company_id, session_date
      ORDER BY delivered_at DESC NULLS LAST, stock_price_close DESC NULLS LAST,
               stock_price_open DESC NULLS LAST, stock_price_min DESC NULLS LAST,
               stock_price_max DESC NULLS LAST, feed ASC NULLS LAST) AS rn
    FROM dated_quotes WHERE session_date IS NOT NULL) WHERE rn = 1)"""

# Quarterly bars rolled up from the daily quotes.
QUARTERLY_BARS = DAILY_QUOTES + """,
quarterly_bars AS (
  SELECT company_id, last_day(make_date(year(session_date), quarter(session_date) * 3, 1)) AS fiscal_period,
    arg_min(stock_price_open, session_date) FILTER (WHERE stock_price_open IS NOT NULL) AS stock_price_open,
    min(stock_price_min) AS stock_price_min, max(stock_price_max) AS stock_price_max,
    arg_max(stock_price_close, session_date) FILTER (WHERE stock_price_close IS NOT NULL) AS stock_price_close,
    count(*) AS sessions
  FROM daily_quotes GROUP BY ALL)"""

# The silver price table.
SILVER_PRICES = SILVER_REPORTS + "," + QUARTERLY_BARS + """,
silver_prices AS (
  SELECT company_id, fiscal_period,
    CAST(round(stock_price_open, 2) AS DECIMAL(10,2)) AS stock_price_open,
    CAST(round(stock_price_min, 2) AS DECIMAL(10,2)) AS stock_price_min,
    CAST(round(stock_price_max, 2) AS DECIMAL(10,2)) AS stock_price_max,
    CAST(round(stock_price_close, 2) AS DECIMAL(10,2)) AS stock_price_close
  FROM quarterly_bars
  WHERE fiscal_period IN (SELECT fiscal_eoq FROM silver_reports WHERE fiscal_eoq IS NOT NULL))"""

# Amounts in PLN millions.
STANDARDIZED = DATED_REPORTS + """,
std_inputs AS (
  SELECT d.*,
    CASE lower(trim(d.unit, ' ')) WHEN 'mln' THEN 0 WHEN 'thousand' THEN 3 WHEN 'units' THEN 6 END AS _exp,
    CASE WHEN upper(trim(d.currency, ' ')) = 'PLN' THEN CAST(1 AS DECIMAL(12,6)) ELSE fx.pln_per_unit END AS _rate
  FROM dated_reports d LEFT JOIN fx_rates fx
    ON fx.currency = upper(trim(d.currency, ' ')) AND fx.fiscal_eoq = d.fiscal_eoq),
standardized AS (
  SELECT company_id, fiscal_period, fiscal_eoq, filed_at,
    (_exp IS NULL OR _rate IS NULL) AS flagged,
    CASE WHEN _exp IS NOT NULL AND _rate IS NOT NULL THEN CAST(
      CASE _exp WHEN 0 THEN round(CAST(revenue_pln_mln AS DECIMAL(30,6)) * _rate, 6)
                WHEN 3 THEN CAST(round(CAST(revenue_pln_mln AS DECIMAL(30,6)) * _rate, 3) AS DECIMAL(30,3)) * CAST(0.001 AS DECIMAL(4,3))
                ELSE CAST(round(CAST(revenue_pln_mln AS DECIMAL(30,6)) * _rate, 0) AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS DECIMAL(18,6)) END AS revenue,
    CASE WHEN _exp IS NOT NULL AND _rate IS NOT NULL THEN CAST(
      CASE _exp WHEN 0 THEN round(CAST(net_income_pln_mln AS DECIMAL(30,6)) * _rate, 6)
                WHEN 3 THEN CAST(round(CAST(net_income_pln_mln AS DECIMAL(30,6)) * _rate, 3) AS DECIMAL(30,3)) * CAST(0.001 AS DECIMAL(4,3))
                ELSE CAST(round(CAST(net_income_pln_mln AS DECIMAL(30,6)) * _rate, 0) AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS DECIMAL(18,6)) END AS net_income,
    CASE WHEN _exp IS NOT NULL AND _rate IS NOT NULL THEN CAST(
      CASE _exp WHEN 0 THEN round(CAST(ebitda_pln_mln AS DECIMAL(30,6)) * _rate, 6)
                WHEN 3 THEN CAST(round(CAST(ebitda_pln_mln AS DECIMAL(30,6)) * _rate, 3) AS DECIMAL(30,3)) * CAST(0.001 AS DECIMAL(4,3))
                ELSE CAST(round(CAST(ebitda_pln_mln AS DECIMAL(30,6)) * _rate, 0) AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS DECIMAL(18,6)) END AS ebitda,
    CASE WHEN _exp IS NOT NULL AND _rate IS NOT NULL THEN CAST(
      CASE _exp WHEN 0 THEN round(CAST(ebit_pln_mln AS DECIMAL(30,6)) * _rate, 6)
                WHEN 3 THEN CAST(round(CAST(ebit_pln_mln AS DECIMAL(30,6)) * _rate, 3) AS DECIMAL(30,3)) * CAST(0.001 AS DECIMAL(4,3))
                ELSE CAST(round(CAST(ebit_pln_mln AS DECIMAL(30,6)) * _rate, 0) AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS DECIMAL(18,6)) END AS ebit
  FROM std_inputs)"""

# The analytic base: latest standardized filing per known company and quarter.
CLEAN_RESULTS = SILVER_COMPANIES + "," + STANDARDIZED + """,
clean_results AS (
  SELECT company_id, fiscal_eoq, CAST(year(fiscal_eoq) * 4 + quarter(fiscal_eoq) - 1 AS INTEGER) AS q,
    CAST(round(coalesce(revenue, 0), 2) AS DECIMAL(18,2)) AS revenue,
    CAST(round(net_income, 2) AS DECIMAL(18,2)) AS net_income,
    CAST(round(ebitda, 2) AS DECIMAL(18,2)) AS ebitda,
    CAST(round(ebit, 2) AS DECIMAL(18,2)) AS ebit, filed_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY company_id, fiscal_eoq
      ORDER BY filed_at DESC NULLS LAST, revenue DESC NULLS LAST, net_income DESC NULLS LAST,
               ebitda DESC NULLS LAST, ebit DESC NULLS LAST) AS rn
    FROM standardized
    WHERE company_id IN (SELECT company_id FROM silver_companies)
      AND fiscal_eoq IS NOT NULL AND NOT flagged) WHERE rn = 1)"""

# Shares in force at each clean quarter end.
SHARES_AT_QUARTER_END = CLEAN_RESULTS + """,
share_changes AS (
  SELECT company_id, effective_date, max(shares_mln) AS shares_mln
  FROM shares_history WHERE shares_mln IS NOT NULL GROUP BY ALL),
shares_at_quarter_end AS (
  SELECT c.company_id, c.fiscal_eoq,
    (SELECT s.shares_mln FROM share_changes s
      WHERE s.company_id = c.company_id AND s.effective_date <= c.fiscal_eoq
      ORDER BY s.effective_date DESC LIMIT 1) AS shares_mln
  FROM clean_results c)"""

# EPS per quarter and trailing.
EPS_TREND = SHARES_AT_QUARTER_END + """,
eps_q AS (
  SELECT c.company_id, c.fiscal_eoq, c.q,
    CASE WHEN s.shares_mln <> 0 THEN c.net_income / s.shares_mln END AS eps
  FROM clean_results c JOIN shares_at_quarter_end s USING (company_id, fiscal_eoq)),
eps_ttm AS (
  SELECT a.company_id, a.fiscal_eoq, a.q, a.eps,
    CASE WHEN count(b.eps) = 4 THEN sum(b.eps) END AS eps_ttm
  FROM eps_q a LEFT JOIN eps_q b ON b.company_id = a.company_id AND b.q BETWEEN a.q - 3 AND a.q
  GROUP BY a.company_id, a.fiscal_eoq, a.q, a.eps),
eps_trend AS (
  SELECT a.company_id, a.fiscal_eoq, a.eps, a.eps_ttm,
    CASE WHEN b.eps_ttm <> 0 THEN (a.eps_ttm - b.eps_ttm) / abs(b.eps_ttm) END AS eps_ttm_yoy
  FROM eps_ttm a LEFT JOIN eps_ttm b ON b.company_id = a.company_id AND b.q = a.q - 4)"""

# Trailing twelve-month sums.
TTM = CLEAN_RESULTS + """,
ttm AS (
  SELECT a.company_id, a.fiscal_eoq, a.q,
    CAST(CASE WHEN count(b.revenue) = 4 THEN sum(b.revenue) END AS DECIMAL(22,2)) AS revenue_ttm,
    CAST(CASE WHEN count(b.net_income) = 4 THEN sum(b.net_income) END AS DECIMAL(22,2)) AS net_income_ttm,
    CAST(CASE WHEN count(b.ebitda) = 4 THEN sum(b.ebitda) END AS DECIMAL(22,2)) AS ebitda_ttm,
    CAST(CASE WHEN count(b.ebit) = 4 THEN sum(b.ebit) END AS DECIMAL(22,2)) AS ebit_ttm
  FROM clean_results a LEFT JOIN clean_results b ON b.company_id = a.company_id AND b.q BETWEEN a.q - 3 AND a.q
  GROUP BY a.company_id, a.fiscal_eoq, a.q)"""

# Market cap and P/E.
VALUATION_MULTIPLES = EPS_TREND + "," + SILVER_PRICES.replace(DATED_REPORTS + ",", "", 1) + """,
valuation_multiples AS (
  SELECT c.company_id, c.fiscal_eoq, p.stock_price_close AS close, s.shares_mln,
    CAST(p.stock_price_close * s.shares_mln AS DOUBLE) AS market_cap, e.eps_ttm,
    CASE WHEN e.eps_ttm > 0 THEN CAST(p.stock_price_close AS DOUBLE) / e.eps_ttm END AS pe
  FROM clean_results c
  JOIN silver_prices p ON p.company_id = c.company_id AND p.fiscal_period = c.fiscal_eoq
  LEFT JOIN shares_at_quarter_end s ON s.company_id = c.company_id AND s.fiscal_eoq = c.fiscal_eoq
  LEFT JOIN eps_trend e ON e.company_id = c.company_id AND e.fiscal_eoq = c.fiscal_eoq)"""

VALUATION_SCORE = VALUATION_MULTIPLES.replace(CLEAN_RESULTS, TTM, 1) + """,
income_growth AS (
  SELECT a.company_id, a.fiscal_eoq,
    CASE WHEN b.net_income_ttm <> 0 THEN (a.net_income_ttm - b.net_income_ttm) / abs(b.net_income_ttm) END AS income_growth
  FROM ttm a LEFT JOIN ttm b ON b.company_id = a.company_id AND b.q = a.q - 4),
scored_rows AS (
  SELECT m.company_id, m.fiscal_eoq, m.pe, g.income_growth
  FROM valuation_multiples m JOIN income_growth g USING (company_id, fiscal_eoq)
  WHERE m.pe IS NOT NULL AND g.income_growth IS NOT NULL),
valuation_score AS (
  SELECT *, 50 * pe_rank + 50 * growth_rank AS score, 50 * pe_rank + 50 * growth_rank >= 75 AS undervalued
  FROM (SELECT company_id, fiscal_eoq, pe, income_growth,
          coalesce((SELECT count(*) FROM scored_rows o WHERE o.fiscal_eoq = r.fiscal_eoq AND o.pe > r.pe)
            / nullif((SELECT count(*) FROM scored_rows o WHERE o.fiscal_eoq = r.fiscal_eoq) - 1, 0), 0.0) AS pe_rank,
          coalesce((SELECT count(*) FROM scored_rows o WHERE o.fiscal_eoq = r.fiscal_eoq AND o.income_growth < r.income_growth)
            / nullif((SELECT count(*) FROM scored_rows o WHERE o.fiscal_eoq = r.fiscal_eoq) - 1, 0), 0.0) AS growth_rank
        FROM scored_rows r))"""

# Gold facts.
FACT_RESULTS = SILVER_COMPANIES + "," + SILVER_REPORTS + """,
fact_results AS (
  SELECT row_number() OVER (ORDER BY c.company_id NULLS FIRST, r.fiscal_eoq NULLS FIRST,
      r.revenue_pln_mln NULLS FIRST, r.net_income_pln_mln NULLS FIRST, r.ebitda_pln_mln NULLS FIRST,
      r.ebit_pln_mln NULLS FIRST) AS result_key,
    c.company_id, r.fiscal_eoq AS fiscal_period, r.revenue_pln_mln, r.net_income_pln_mln,
    r.ebitda_pln_mln, r.ebit_pln_mln
  FROM silver_companies c LEFT JOIN silver_reports r ON r.company_id = c.company_id)"""

FACT_STOCKPRICE = SILVER_COMPANIES + "," + SILVER_PRICES + """,
fact_stockprice AS (
  SELECT row_number() OVER (ORDER BY c.company_id NULLS FIRST, p.fiscal_period NULLS FIRST,
      p.stock_price_open NULLS FIRST, p.stock_price_min NULLS FIRST, p.stock_price_max NULLS FIRST,
      p.stock_price_close NULLS FIRST) AS stockprice_key,
    c.company_id, p.fiscal_period, p.stock_price_open, p.stock_price_min, p.stock_price_max, p.stock_price_close
  FROM silver_companies c LEFT JOIN silver_prices p ON p.company_id = c.company_id)"""

# Unique trades: each field from the earliest copy that has it (arg_min skips NULL values).
UNIQUE_TRADES = """
unique_trades AS (
  SELECT tick_id, arg_min(company_id, received_at) AS company_id, arg_min(traded_at, received_at) AS traded_at,
    arg_min(price, received_at) AS price, arg_min(volume, received_at) AS volume,
    min(received_at) AS received_at, CAST(arg_min(traded_at, received_at) AT TIME ZONE 'UTC' AS DATE) AS session_date
  FROM quote_ticks GROUP BY tick_id)"""

DAILY_BARS = UNIQUE_TRADES + """,
daily_bars AS (
  SELECT company_id, session_date,
    arg_min(price, (traded_at, tick_id)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (traded_at, tick_id)) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trades
  FROM unique_trades WHERE price > 0 GROUP BY ALL)"""


def _q(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip() + "\n"


SILVER_COMPANIES_SQL = _q(SILVER_COMPANIES, "SELECT * FROM silver_companies")
GOLD_DIM_COMPANY_SQL = SILVER_COMPANIES_SQL
SILVER_FINANCIALS_SQL = _q(SILVER_REPORTS, "SELECT * FROM silver_reports")
SILVER_PRICES_SQL = _q(SILVER_PRICES, "SELECT * FROM silver_prices")
DERIVE_QUARTER_END_SQL = _q(DATED_REPORTS, "SELECT company_id, fiscal_period, fiscal_eoq FROM dated_reports")
TRIM_TEXT_SQL = """
SELECT company_id, load_seq, ticker, trim(company_name, ' ') AS company_name, trim(sector, ' ') AS sector,
       trim(industry, ' ') AS industry FROM company_info
"""
MAP_CODES_SQL = """
SELECT company_id, load_seq,
  CASE lower(trim(sector, ' ')) WHEN 'tech' THEN 'Technology' WHEN 'fin' THEN 'Financials' ELSE trim(sector, ' ') END AS sector,
  CASE lower(trim(industry, ' ')) WHEN 's&s' THEN 'Software & Services' ELSE trim(industry, ' ') END AS industry
FROM company_info
"""
FILL_NULL_MEASURES_SQL = """
SELECT company_id, fiscal_period, coalesce(revenue_pln_mln, 0) AS revenue_pln_mln, net_income_pln_mln,
       ebitda_pln_mln, ebit_pln_mln FROM fin_reports
"""
DEDUP_BY_KEY_SQL = _q(LATEST_COMPANY_ROWS, "SELECT * FROM latest_company_rows")
DUPLICATE_COMPANIES_SQL = """
SELECT company_id, count(*) AS nr_of_same_companies FROM company_info GROUP BY company_id HAVING count(*) > 1
"""
DUPLICATE_QUOTES_SQL = """
SELECT company_id, fiscal_period, count(*) AS nr_of_rows, count(DISTINCT delivered_at) AS nr_of_deliveries
FROM key_metrics GROUP BY ALL HAVING count(*) > 1
"""
DUPLICATE_REPORTS_SQL = _q(SILVER_REPORTS, """
SELECT company_id, fiscal_eoq, count(*) AS nr_of_same_reports FROM silver_reports GROUP BY ALL HAVING count(*) > 1
""")
UNTRIMMED_TEXT_SQL = """
SELECT company_id, load_seq, column_name, value FROM (
  SELECT company_id, load_seq, 'company_name' AS column_name, company_name AS value FROM company_info
  UNION ALL SELECT company_id, load_seq, 'sector', sector FROM company_info
  UNION ALL SELECT company_id, load_seq, 'industry', industry FROM company_info)
WHERE value IS NOT NULL AND (starts_with(value, ' ') OR ends_with(value, ' '))
"""
NEGATIVE_PRICES_SQL = """
SELECT * FROM key_metrics
WHERE stock_price_open < 0 OR stock_price_min < 0 OR stock_price_max < 0 OR stock_price_close < 0
"""
INVALID_DATES_SQL = _q(DAILY_QUOTES.split("daily_quotes AS")[0].rstrip().rstrip(","), """
SELECT company_id, fiscal_period, delivered_at FROM dated_quotes WHERE fiscal_period IS NOT NULL AND session_date IS NULL
""")
INVALID_REVENUE_SQL = _q(SILVER_REPORTS, """
SELECT company_id, fiscal_period, revenue_pln_mln FROM silver_reports WHERE revenue_pln_mln < 0 OR revenue_pln_mln IS NULL
""")
KEYS_OUT_OF_RANGE_SQL = _q(SILVER_COMPANIES + "," + SILVER_REPORTS, """
SELECT DISTINCT company_id FROM silver_reports
WHERE company_id IS NULL OR company_id < (SELECT min(company_id) FROM silver_companies)
   OR company_id > (SELECT max(company_id) FROM silver_companies)
""")
UPSERT_DAILY_QUOTES_SQL = _q(DAILY_QUOTES, "SELECT * FROM daily_quotes")
OHLC_ROLLUP_SQL = _q(QUARTERLY_BARS, "SELECT * FROM quarterly_bars")
OHLC_CONSISTENCY_SQL = _q(DAILY_QUOTES, """
SELECT company_id, session_date, stock_price_open, stock_price_min, stock_price_max, stock_price_close, feed,
  concat_ws(',',
    CASE WHEN stock_price_min > stock_price_max THEN 'min_above_max' END,
    CASE WHEN stock_price_open < stock_price_min OR stock_price_open > stock_price_max THEN 'open_outside' END,
    CASE WHEN stock_price_close < stock_price_min OR stock_price_close > stock_price_max THEN 'close_outside' END) AS reasons
FROM daily_quotes
WHERE coalesce(stock_price_min > stock_price_max, false)
   OR coalesce(stock_price_open < stock_price_min, false) OR coalesce(stock_price_open > stock_price_max, false)
   OR coalesce(stock_price_close < stock_price_min, false) OR coalesce(stock_price_close > stock_price_max, false)
""")
PRUNE_OFF_CALENDAR_SQL = _q(SILVER_REPORTS + "," + DAILY_QUOTES.split("daily_quotes AS")[0].rstrip().rstrip(","), """
SELECT company_id, session_date AS fiscal_period, stock_price_open, stock_price_min, stock_price_max, stock_price_close
FROM dated_quotes
WHERE EXISTS (SELECT 1 FROM silver_reports WHERE fiscal_eoq IS NOT NULL)
  AND (session_date IS NULL OR session_date IN (SELECT fiscal_eoq FROM silver_reports WHERE fiscal_eoq IS NOT NULL))
""")
FIND_OFF_CALENDAR_SQL = _q(SILVER_REPORTS + "," + DAILY_QUOTES.split("daily_quotes AS")[0].rstrip().rstrip(","), """
SELECT company_id, session_date AS fiscal_period, stock_price_open, stock_price_min, stock_price_max, stock_price_close
FROM dated_quotes WHERE session_date NOT IN (SELECT fiscal_eoq FROM silver_reports)
   OR NOT EXISTS (SELECT 1 FROM silver_reports)
""")
GOLD_FACT_RESULTS_SQL = _q(FACT_RESULTS, "SELECT * FROM fact_results")
GOLD_FACT_STOCKPRICE_SQL = _q(FACT_STOCKPRICE, "SELECT * FROM fact_stockprice")
MISSING_MARKET_DATA_SQL = _q(FACT_RESULTS + "," + SILVER_PRICES.replace(SILVER_REPORTS + ",", "", 1), """
SELECT * FROM fact_results f WHERE fiscal_period IS NOT NULL
  AND company_id NOT IN (SELECT company_id FROM silver_prices)
""")
MISSING_MARKET_DATA_BY_QUARTER_SQL = _q(FACT_RESULTS + "," + SILVER_PRICES.replace(SILVER_REPORTS + ",", "", 1), """
SELECT * FROM fact_results f WHERE fiscal_period IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_prices p WHERE p.company_id = f.company_id AND p.fiscal_period = f.fiscal_period)
""")
STANDARDIZE_UNITS_SQL = _q(STANDARDIZED, """
SELECT company_id, fiscal_period, fiscal_eoq, revenue, net_income, ebitda, ebit, flagged FROM standardized
""")
CLEAN_RESULTS_SQL = _q(CLEAN_RESULTS, "SELECT * FROM clean_results")
PROFIT_MARGINS_SQL = _q(CLEAN_RESULTS, """
SELECT company_id, fiscal_eoq,
  CASE WHEN revenue > 0 THEN net_income / revenue END AS net_margin,
  CASE WHEN revenue > 0 THEN ebit / revenue END AS operating_margin
FROM clean_results
""")
GROWTH_QOQ_SQL = _q(CLEAN_RESULTS, """
SELECT a.company_id, a.fiscal_eoq,
  CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / abs(b.revenue) END AS revenue_qoq,
  CASE WHEN b.net_income <> 0 THEN (a.net_income - b.net_income) / abs(b.net_income) END AS net_income_qoq
FROM clean_results a LEFT JOIN clean_results b ON b.company_id = a.company_id AND b.q = a.q - 1
""")
GROWTH_YOY_SQL = _q(CLEAN_RESULTS, """
SELECT a.company_id, a.fiscal_eoq,
  CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / abs(b.revenue) END AS revenue_yoy,
  CASE WHEN b.net_income <> 0 THEN (a.net_income - b.net_income) / abs(b.net_income) END AS net_income_yoy
FROM clean_results a LEFT JOIN clean_results b ON b.company_id = a.company_id AND b.q = a.q - 4
""")
TTM_FINANCIALS_SQL = _q(TTM, "SELECT company_id, fiscal_eoq, revenue_ttm, net_income_ttm, ebitda_ttm, ebit_ttm FROM ttm")
SHARES_AT_QUARTER_END_SQL = _q(SHARES_AT_QUARTER_END, "SELECT * FROM shares_at_quarter_end")
EPS_TREND_SQL = _q(EPS_TREND, "SELECT * FROM eps_trend")
VALUATION_MULTIPLES_SQL = _q(VALUATION_MULTIPLES, "SELECT * FROM valuation_multiples")
VALUATION_SCORE_SQL = _q(VALUATION_SCORE, "SELECT * FROM valuation_score")
REPORT_COVERAGE_SQL = _q(CLEAN_RESULTS, """
SELECT s.company_id, min(c.fiscal_eoq) AS first_eoq, max(c.fiscal_eoq) AS last_eoq, count(c.q) AS quarters_reported,
  coalesce(max(c.q) - min(c.q) + 1 - count(c.q), 0) AS quarters_missing
FROM silver_companies s LEFT JOIN clean_results c USING (company_id) GROUP BY s.company_id
""")
FILL_MISSING_QUARTERS_SQL = _q(CLEAN_RESULTS, """
SELECT g.company_id, last_day(make_date(CAST(floor(g.q / 4) AS INTEGER), CAST(g.q - floor(g.q / 4) * 4 + 1 AS INTEGER) * 3, 1)) AS fiscal_eoq,
  c.revenue, c.net_income, c.ebitda, c.ebit, c.company_id IS NULL AS is_filled
FROM (SELECT company_id, unnest(range(min(q), max(q) + 1)) AS q FROM clean_results GROUP BY company_id) g
LEFT JOIN clean_results c ON c.company_id = g.company_id AND c.q = g.q
""")
SECTOR_EFFICIENCY_SQL = _q(SHARES_AT_QUARTER_END, """
SELECT s.sector, c.fiscal_eoq, count(DISTINCT c.company_id) AS companies,
  sum(c.ebit) FILTER (WHERE c.ebit IS NOT NULL AND c.revenue > 0) / sum(c.revenue) FILTER (WHERE c.ebit IS NOT NULL AND c.revenue > 0) AS ebit_margin,
  sum(c.ebitda) FILTER (WHERE c.ebitda IS NOT NULL AND c.revenue > 0) / sum(c.revenue) FILTER (WHERE c.ebitda IS NOT NULL AND c.revenue > 0) AS ebitda_margin,
  sum(c.net_income) FILTER (WHERE c.net_income IS NOT NULL AND sh.shares_mln > 0) / sum(sh.shares_mln) FILTER (WHERE c.net_income IS NOT NULL AND sh.shares_mln > 0) AS eps
FROM clean_results c JOIN silver_companies s USING (company_id)
LEFT JOIN shares_at_quarter_end sh ON sh.company_id = c.company_id AND sh.fiscal_eoq = c.fiscal_eoq
GROUP BY s.sector, c.fiscal_eoq
""")
TOP_INDICATOR_CHANGES_SQL = _q(CLEAN_RESULTS, """
, growths AS (
  SELECT a.company_id, a.fiscal_eoq, m.measure,
    CASE m.measure WHEN 'revenue' THEN (a.revenue - b.revenue) / abs(b.revenue)
                   WHEN 'net_income' THEN (a.net_income - b.net_income) / abs(b.net_income)
                   WHEN 'ebitda' THEN (a.ebitda - b.ebitda) / abs(b.ebitda)
                   ELSE (a.ebit - b.ebit) / abs(b.ebit) END AS growth
  FROM clean_results a JOIN clean_results b ON b.company_id = a.company_id AND b.q = a.q - 4
  CROSS JOIN (VALUES ('revenue'), ('net_income'), ('ebitda'), ('ebit')) m(measure)
  WHERE CASE m.measure WHEN 'revenue' THEN b.revenue WHEN 'net_income' THEN b.net_income
                       WHEN 'ebitda' THEN b.ebitda ELSE b.ebit END <> 0)
SELECT company_id, CAST(position AS INTEGER) AS position, fiscal_eoq, measure, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY abs(growth) DESC, fiscal_eoq, measure) AS position
  FROM growths WHERE growth IS NOT NULL) WHERE position <= 3
""").replace("\n, growths", ", growths")
RESTATEMENT_CHANGES_SQL = _q(DATED_REPORTS, """
SELECT company_id, fiscal_eoq, count(DISTINCT (revenue_pln_mln, net_income_pln_mln, ebitda_pln_mln, ebit_pln_mln, currency, unit)) AS versions,
  count(*) AS n_rows, min(filed_at) AS first_filed_at, max(filed_at) AS last_filed_at,
  (SELECT max(revenue_pln_mln) FROM dated_reports d2 WHERE d2.company_id = d.company_id AND d2.fiscal_eoq = d.fiscal_eoq
     AND d2.filed_at = min(d.filed_at)) AS first_revenue,
  (SELECT max(revenue_pln_mln) FROM dated_reports d2 WHERE d2.company_id = d.company_id AND d2.fiscal_eoq = d.fiscal_eoq
     AND d2.filed_at = max(d.filed_at)) AS last_revenue
FROM dated_reports d WHERE company_id IS NOT NULL AND fiscal_eoq IS NOT NULL
GROUP BY company_id, fiscal_eoq
HAVING count(DISTINCT (revenue_pln_mln, net_income_pln_mln, ebitda_pln_mln, ebit_pln_mln, currency, unit)) >= 2
""")
UPSERT_REPORT_RESTATEMENTS_SQL = _q(DATED_REPORTS, """
SELECT company_id, fiscal_eoq, fiscal_period, revenue_pln_mln, net_income_pln_mln, ebitda_pln_mln, ebit_pln_mln,
       currency, unit, filed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id, fiscal_eoq ORDER BY filed_at DESC NULLS LAST,
     revenue_pln_mln DESC NULLS LAST, net_income_pln_mln DESC NULLS LAST, ebitda_pln_mln DESC NULLS LAST,
     ebit_pln_mln DESC NULLS LAST, fiscal_period NULLS LAST, currency NULLS LAST, unit NULLS LAST) AS rn
  FROM dated_reports WHERE company_id IS NOT NULL AND fiscal_eoq IS NOT NULL) WHERE rn = 1
""")
DAILY_BARS_FROM_TICKS_SQL = _q(DAILY_BARS, "SELECT * FROM daily_bars")
ORPHAN_FACTS_SQL = _q(SILVER_COMPANIES, """
SELECT 'fin_reports' AS source, company_id, count(*) AS orphan_rows FROM fin_reports
WHERE company_id IS NULL OR company_id NOT IN (SELECT company_id FROM silver_companies) GROUP BY ALL
UNION ALL
SELECT 'key_metrics', company_id, count(*) FROM key_metrics
WHERE company_id IS NULL OR company_id NOT IN (SELECT company_id FROM silver_companies) GROUP BY ALL
UNION ALL
SELECT 'quote_ticks', company_id, count(*) FROM quote_ticks
WHERE company_id IS NULL OR company_id NOT IN (SELECT company_id FROM silver_companies) GROUP BY ALL
""")
CHANGE_SCORE_SQL = _q(CLEAN_RESULTS, """
, pairs AS (
  SELECT s.company_id,
    CASE WHEN s.revenue <> 0 THEN (e.revenue - s.revenue) / abs(s.revenue) END AS revenue_growth,
    CASE WHEN s.net_income <> 0 THEN (e.net_income - s.net_income) / abs(s.net_income) END AS net_income_growth,
    CASE WHEN s.ebitda <> 0 THEN (e.ebitda - s.ebitda) / abs(s.ebitda) END AS ebitda_growth,
    CASE WHEN s.ebit <> 0 THEN (e.ebit - s.ebit) / abs(s.ebit) END AS ebit_growth
  FROM clean_results s JOIN clean_results e ON e.company_id = s.company_id
  WHERE s.fiscal_eoq = DATE '2024-09-30' AND e.fiscal_eoq = DATE '2025-09-30'),
complete AS (
  SELECT * FROM pairs WHERE revenue_growth IS NOT NULL AND net_income_growth IS NOT NULL
    AND ebitda_growth IS NOT NULL AND ebit_growth IS NOT NULL)
SELECT *, 25 * (percent_rank() OVER (ORDER BY revenue_growth) + percent_rank() OVER (ORDER BY net_income_growth)
  + percent_rank() OVER (ORDER BY ebitda_growth) + percent_rank() OVER (ORDER BY ebit_growth)) AS score
FROM complete
""").replace("\n, pairs", ", pairs")
CONFORM_SCHEMA_SQL = """
WITH r AS (
  SELECT company_id, fiscal_period, round(revenue_pln_mln, 2) AS a, round(net_income_pln_mln, 2) AS b,
         round(ebitda_pln_mln, 2) AS c, round(ebit_pln_mln, 2) AS d FROM fin_reports),
f AS (
  SELECT *, coalesce(abs(a) >= 100000000, false) AS oa, coalesce(abs(b) >= 100000000, false) AS ob,
         coalesce(abs(c) >= 100000000, false) AS oc, coalesce(abs(d) >= 100000000, false) AS od,
         coalesce(length(fiscal_period) > 10, false) AS ol FROM r)
SELECT company_id, fiscal_period,
  CAST(CASE WHEN NOT oa THEN a END AS DECIMAL(10,2)) AS revenue_pln_mln,
  CAST(CASE WHEN NOT ob THEN b END AS DECIMAL(10,2)) AS net_income_pln_mln,
  CAST(CASE WHEN NOT oc THEN c END AS DECIMAL(10,2)) AS ebitda_pln_mln,
  CAST(CASE WHEN NOT od THEN d END AS DECIMAL(10,2)) AS ebit_pln_mln,
  (ol OR oa OR ob OR oc OR od) AS rejected,
  nullif(concat_ws(',', CASE WHEN ol THEN 'fiscal_period' END, CASE WHEN oa THEN 'revenue_pln_mln' END,
    CASE WHEN ob THEN 'net_income_pln_mln' END, CASE WHEN oc THEN 'ebitda_pln_mln' END,
    CASE WHEN od THEN 'ebit_pln_mln' END), '') AS reasons
FROM f
"""


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL for every job that has one."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return dict(sorted(out.items()))

# Streaming jobs: their final results restated as batch queries over the whole feed.
STREAM_DAILY_BARS_SQL = _q(UNIQUE_TRADES, """
SELECT company_id, session_date,
  arg_min(price, (traded_at, tick_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (traded_at, tick_id)) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trades
FROM unique_trades
WHERE price > 0 AND received_at AT TIME ZONE 'UTC' < CAST(session_date AS TIMESTAMP) + INTERVAL 26 HOUR
GROUP BY ALL
""")
STREAM_REPORT_UPSERTS_SQL = UPSERT_REPORT_RESTATEMENTS_SQL
STREAM_QUOTE_UPSERTS_SQL = UPSERT_DAILY_QUOTES_SQL
STREAM_TICK_QUALITY_SQL = _q(SILVER_COMPANIES, """
, per_trade AS (
  SELECT tick_id, CAST(traded_at AT TIME ZONE 'UTC' AS DATE) AS session_date, count(*) AS n, count(price) = 0 AS null_price,
    count(volume) = 0 AS null_volume, min(received_at) AS first_received, arg_min(company_id, received_at) AS company_id
  FROM quote_ticks GROUP BY ALL)
SELECT session_date, sum(n) AS n_rows, count(*) AS trades, sum(n) - count(*) AS duplicate_rows,
  count(*) FILTER (WHERE null_price) AS null_price, count(*) FILTER (WHERE null_volume) AS null_volume,
  count(*) FILTER (WHERE first_received AT TIME ZONE 'UTC' >= CAST(session_date AS TIMESTAMP) + INTERVAL 26 HOUR) AS late_trades,
  count(*) FILTER (WHERE company_id IS NULL OR company_id NOT IN (SELECT company_id FROM silver_companies)) AS unknown_company
FROM per_trade GROUP BY session_date
""").replace("\n, per_trade", ", per_trade")

UNDERVALUED_COMPANIES_SQL = _q(VALUATION_SCORE, """
SELECT v.company_id, v.fiscal_eoq, s.ticker, s.company_name, s.sector, v.score, v.pe
FROM valuation_score v JOIN silver_companies s USING (company_id)
WHERE v.undervalued AND v.fiscal_eoq = (SELECT max(fiscal_eoq) FROM valuation_score)
""")
COMPANY_SCORECARD_SQL = _q(VALUATION_SCORE, """
SELECT c.company_id, s.ticker, s.sector, c.fiscal_eoq, c.revenue,
  CASE WHEN c.revenue > 0 THEN c.net_income / c.revenue END AS net_margin,
  CASE WHEN p.revenue <> 0 THEN (c.revenue - p.revenue) / abs(p.revenue) END AS revenue_yoy,
  e.eps_ttm, v.pe, v.score
FROM clean_results c JOIN silver_companies s USING (company_id)
LEFT JOIN clean_results p ON p.company_id = c.company_id AND p.q = c.q - 4
LEFT JOIN eps_trend e ON e.company_id = c.company_id AND e.fiscal_eoq = c.fiscal_eoq
LEFT JOIN valuation_score v ON v.company_id = c.company_id AND v.fiscal_eoq = c.fiscal_eoq
WHERE c.q = (SELECT max(q) FROM clean_results m WHERE m.company_id = c.company_id)
""")
MARGIN_TREND_SQL = _q(CLEAN_RESULTS, """
, m AS (
  SELECT company_id, fiscal_eoq, q,
    CASE WHEN revenue > 0 THEN net_income / revenue END AS net_margin,
    CASE WHEN revenue > 0 THEN ebit / revenue END AS operating_margin,
    max(q) OVER (PARTITION BY company_id) AS last_q, max(fiscal_eoq) OVER (PARTITION BY company_id) AS last_eoq
  FROM clean_results)
SELECT company_id, last_eoq,
  CAST(count(net_margin) AS INTEGER) AS n_net,
  CASE WHEN count(net_margin) >= 6 THEN avg(net_margin) END AS net_margin_mean,
  CASE WHEN count(net_margin) >= 6 THEN regr_slope(net_margin, q) END AS net_margin_slope,
  CAST(count(operating_margin) AS INTEGER) AS n_operating,
  CASE WHEN count(operating_margin) >= 6 THEN avg(operating_margin) END AS operating_margin_mean,
  CASE WHEN count(operating_margin) >= 6 THEN regr_slope(operating_margin, q) END AS operating_margin_slope
FROM m WHERE q > last_q - 8 GROUP BY company_id, last_eoq
""").replace("\n, m AS", ", m AS")

DIVIDEND_ANALYSIS_SQL = _q(VALUATION_MULTIPLES, """
, paid AS (
  SELECT d.company_id, d.ex_date, CASE WHEN d.cur = 'PLN' THEN d.amount_per_share ELSE d.amount_per_share * fx.pln_per_unit END AS pln
  FROM (SELECT *, upper(trim(currency, ' ')) AS cur FROM dividends WHERE company_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY company_id, ex_date ORDER BY announced_at DESC NULLS LAST,
          amount_per_share DESC NULLS LAST, upper(trim(currency, ' ')) NULLS LAST) = 1) d
  LEFT JOIN fx_rates fx ON fx.currency = d.cur
    AND fx.fiscal_eoq = last_day(make_date(year(d.ex_date), quarter(d.ex_date) * 3, 1))),
paid_in_year AS (
  SELECT c.company_id, c.fiscal_eoq,
    CASE WHEN count(p.ex_date) = 0 THEN 0.0 WHEN count(p.pln) = count(p.ex_date) THEN CAST(sum(p.pln) AS DOUBLE) END AS dps
  FROM clean_results c LEFT JOIN paid p ON p.company_id = c.company_id
    AND p.ex_date <= c.fiscal_eoq AND p.ex_date > last_day(c.fiscal_eoq - INTERVAL 12 MONTH)
  GROUP BY c.company_id, c.fiscal_eoq),
dividend_rows AS (
  SELECT t.*, s.sector, v.close, v.shares_mln, v.market_cap, e.eps_ttm
  FROM paid_in_year t JOIN silver_companies s USING (company_id)
  JOIN eps_trend e USING (company_id, fiscal_eoq) LEFT JOIN valuation_multiples v USING (company_id, fiscal_eoq)),
sector_yields AS (
  SELECT sector, fiscal_eoq, sum(dps * CAST(shares_mln AS DOUBLE)) / sum(market_cap) AS sector_yield
  FROM dividend_rows WHERE dps IS NOT NULL AND market_cap > 0 GROUP BY ALL)
SELECT d.company_id, d.fiscal_eoq, d.sector, d.dps,
  CASE WHEN d.close > 0 THEN d.dps / CAST(d.close AS DOUBLE) END AS dividend_yield,
  CASE WHEN d.eps_ttm > 0 THEN d.dps / d.eps_ttm END AS payout_ratio, y.sector_yield
FROM dividend_rows d LEFT JOIN sector_yields y ON y.sector IS NOT DISTINCT FROM d.sector AND y.fiscal_eoq = d.fiscal_eoq
""").replace("\n, paid AS", ", paid AS")

SURROGATE_KEY_SQL = """
SELECT row_number() OVER (ORDER BY company_id NULLS FIRST, fiscal_period NULLS FIRST, filed_at NULLS FIRST,
    revenue_pln_mln NULLS FIRST, net_income_pln_mln NULLS FIRST, ebitda_pln_mln NULLS FIRST, ebit_pln_mln NULLS FIRST,
    currency NULLS FIRST, unit NULLS FIRST) AS row_key,
  company_id, fiscal_period, revenue_pln_mln, net_income_pln_mln, ebitda_pln_mln, ebit_pln_mln, currency, unit, filed_at
FROM fin_reports
"""
LOAD_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY loaded_at NULLS FIRST, load_seq NULLS FIRST, ticker NULLS FIRST,
    company_name NULLS FIRST, sector NULLS FIRST, industry NULLS FIRST) AS row_id,
  ticker, company_name, sector, industry, load_seq, loaded_at
FROM company_info
"""
ENFORCE_KEYS_SQL = _q(LATEST_COMPANY_ROWS, """
SELECT 'null_key' AS violation, CAST(NULL AS BIGINT) AS company_id, count(*) AS n_rows
FROM latest_company_rows WHERE company_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'repeated_key', company_id, count(*) FROM latest_company_rows WHERE company_id IS NOT NULL
GROUP BY company_id HAVING count(*) > 1
UNION ALL
SELECT 'null_ticker', company_id, count(*) FROM latest_company_rows WHERE ticker IS NULL GROUP BY company_id
""")
FULL_REFRESH_SQL = "SELECT * FROM fin_reports\n"
APPEND_ROWS_SQL = """
SELECT * FROM fin_reports
UNION ALL
SELECT company_id, fiscal_period, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM fin_reports
"""
CROSS_FACT_AUDIT_SQL = _q(FACT_RESULTS + "," + FACT_STOCKPRICE.replace(SILVER_COMPANIES + ",", "", 1).replace(SILVER_REPORTS + ",", "", 1), """
SELECT f.*, c.ticker, c.company_name, c.sector, c.industry
FROM fact_results f JOIN silver_companies c USING (company_id)
WHERE f.company_id NOT IN (SELECT company_id FROM fact_stockprice)
""")
PUBLISH_GOLD_SQL = _q(FACT_RESULTS + "," + FACT_STOCKPRICE.replace(SILVER_COMPANIES + ",", "", 1).replace(SILVER_REPORTS + ",", "", 1), """
SELECT 'dim_company' AS relation, count(*) AS row_count FROM silver_companies
UNION ALL SELECT 'fact_results', count(*) FROM fact_results
UNION ALL SELECT 'fact_stockprice', count(*) FROM fact_stockprice
""")
LOAD_SILVER_SQL = _q(SILVER_PRICES + "," + SILVER_COMPANIES.replace(LATEST_COMPANY_ROWS, LATEST_COMPANY_ROWS, 1), """
SELECT 'companies_info' AS table_name, (SELECT count(*) FROM silver_companies) AS rows_written,
  (SELECT count(*) FROM cleansed_companies) - (SELECT count(*) FROM silver_companies) AS rows_quarantined
UNION ALL
SELECT 'fin_reports', (SELECT count(*) FROM silver_reports), (SELECT count(*) FROM fin_reports) - (SELECT count(*) FROM silver_reports)
UNION ALL
SELECT 'key_metrics', (SELECT count(*) FROM silver_prices), (SELECT count(*) FROM dated_quotes WHERE session_date IS NULL)
""")
REFRESH_WAREHOUSE_SQL = _q(FACT_RESULTS + "," + FACT_STOCKPRICE.replace(SILVER_COMPANIES + ",", "", 1).replace(SILVER_REPORTS + ",", "", 1), """
SELECT 'bronze' AS layer, 'companies_info' AS relation, (SELECT count(*) FROM company_info) AS row_count
UNION ALL SELECT 'bronze', 'fin_reports', (SELECT count(*) FROM fin_reports)
UNION ALL SELECT 'bronze', 'key_metrics', (SELECT count(*) FROM key_metrics)
UNION ALL SELECT 'silver', 'companies_info', (SELECT count(*) FROM silver_companies)
UNION ALL SELECT 'silver', 'fin_reports', (SELECT count(*) FROM silver_reports)
UNION ALL SELECT 'silver', 'key_metrics', (SELECT count(*) FROM silver_prices)
UNION ALL SELECT 'gold', 'dim_company', (SELECT count(*) FROM silver_companies)
UNION ALL SELECT 'gold', 'fact_results', (SELECT count(*) FROM fact_results)
UNION ALL SELECT 'gold', 'fact_stockprice', (SELECT count(*) FROM fact_stockprice)
""")
QUARANTINE_INVALID_ROWS_SQL = _q(SILVER_COMPANIES + "," + STANDARDIZED.replace(DATED_REPORTS, DATED_REPORTS + """,
numbered_reports AS (SELECT row_number() OVER () AS _rid, * FROM dated_reports)""", 1).replace(
    "FROM dated_reports d LEFT JOIN fx_rates fx", "FROM numbered_reports d LEFT JOIN fx_rates fx").replace(
    "SELECT company_id, fiscal_period, fiscal_eoq, filed_at,\n    (_exp IS NULL", "SELECT _rid, company_id, fiscal_period, fiscal_eoq, filed_at,\n    (_exp IS NULL"), """
, checked AS (
  SELECT n.company_id, n.fiscal_period, n.revenue_pln_mln, n.net_income_pln_mln, n.ebitda_pln_mln, n.ebit_pln_mln,
    n.currency, n.unit, n.filed_at,
    nullif(concat_ws(',',
      CASE WHEN n.company_id IS NULL THEN 'missing_company_id' END,
      CASE WHEN n.company_id IS NOT NULL AND n.company_id NOT IN (SELECT company_id FROM silver_companies) THEN 'unknown_company' END,
      CASE WHEN n.fiscal_eoq IS NULL THEN 'bad_period' END,
      CASE WHEN length(n.fiscal_period) > 10 THEN 'period_too_long' END,
      CASE WHEN n.revenue_pln_mln IS NULL OR n.revenue_pln_mln < 0 THEN 'invalid_revenue' END,
      CASE WHEN abs(round(n.revenue_pln_mln, 2)) >= 100000000 OR abs(round(n.net_income_pln_mln, 2)) >= 100000000
             OR abs(round(n.ebitda_pln_mln, 2)) >= 100000000 OR abs(round(n.ebit_pln_mln, 2)) >= 100000000 THEN 'overflow' END,
      CASE WHEN s.flagged THEN 'bad_unit_or_currency' END), '') AS reasons
  FROM numbered_reports n JOIN standardized s USING (_rid))
SELECT company_id, fiscal_period, revenue_pln_mln, net_income_pln_mln, ebitda_pln_mln, ebit_pln_mln, currency, unit,
  filed_at, reasons IS NULL AS accepted, reasons FROM checked
""").replace("\n, checked AS", ", checked AS")

PRICE_RETURN_VS_EARNINGS_SQL = _q(VALUATION_MULTIPLES, """
, bars AS (
  SELECT company_id, fiscal_period, year(fiscal_period) * 4 + quarter(fiscal_period) - 1 AS pq, stock_price_close AS close
  FROM silver_prices),
returns AS (
  SELECT a.company_id, a.fiscal_period AS fiscal_eoq, a.close,
    CASE WHEN b.close > 0 THEN (a.close - b.close) / abs(b.close) END AS price_return
  FROM bars a LEFT JOIN bars b ON b.company_id = a.company_id AND b.pq = a.pq - 1)
SELECT r.company_id, r.fiscal_eoq, r.close, r.price_return, e.eps_ttm_yoy,
  CASE WHEN sign(r.price_return) * sign(e.eps_ttm_yoy) <> 0 THEN sign(r.price_return) * sign(e.eps_ttm_yoy) > 0 END AS same_direction
FROM returns r JOIN eps_trend e USING (company_id, fiscal_eoq)
""").replace("\n, bars AS", ", bars AS")
SECTOR_VALUATION_SQL = _q(VALUATION_MULTIPLES, """
, m AS (
  SELECT v.*, s.sector FROM valuation_multiples v JOIN silver_companies s USING (company_id)),
agg AS (
  SELECT sector, fiscal_eoq, count(close * shares_mln) AS companies,
    CAST(sum(CAST(close AS DECIMAL(38,2)) * shares_mln) AS DOUBLE) AS market_cap,
    sum(eps_ttm * CAST(shares_mln AS DOUBLE)) FILTER (WHERE eps_ttm IS NOT NULL AND shares_mln > 0) AS earn,
    CAST(sum(CAST(close AS DECIMAL(38,2)) * shares_mln) FILTER (WHERE eps_ttm IS NOT NULL AND shares_mln > 0) AS DOUBLE) AS cap
  FROM m GROUP BY sector, fiscal_eoq)
SELECT sector, fiscal_eoq, companies, market_cap,
  CASE WHEN cap > 0 THEN earn / cap END AS earnings_yield,
  CASE WHEN cap > 0 AND earn / cap > 0 THEN 1.0 / (earn / cap) END AS pe
FROM agg
""").replace("\n, m AS", ", m AS")

DATES_OUT_OF_BOUNDS_SQL = _q(SILVER_PRICES, """
SELECT DISTINCT fiscal_period FROM silver_prices
WHERE fiscal_period < DATE '2022-03-31' OR fiscal_period > current_date
""")


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql.strip()}) AS counted)"


# Every check: checked relation, rule, the relation's rows and the check's violations.
_QUALITY_CHECKS = [
    ("company_info", "duplicate_companies", "SELECT * FROM company_info", DUPLICATE_COMPANIES_SQL),
    ("company_info", "untrimmed_text", "SELECT * FROM company_info", UNTRIMMED_TEXT_SQL),
    ("silver_financials", "duplicate_reports", SILVER_FINANCIALS_SQL, DUPLICATE_REPORTS_SQL),
    ("silver_financials", "keys_out_of_range", SILVER_FINANCIALS_SQL, KEYS_OUT_OF_RANGE_SQL),
    ("silver_financials", "invalid_revenue", SILVER_FINANCIALS_SQL, INVALID_REVENUE_SQL),
    ("key_metrics", "negative_prices", "SELECT * FROM key_metrics", NEGATIVE_PRICES_SQL),
    ("key_metrics", "invalid_dates", "SELECT * FROM key_metrics", INVALID_DATES_SQL),
    ("key_metrics", "duplicate_quotes", "SELECT * FROM key_metrics", DUPLICATE_QUOTES_SQL),
    ("silver_prices", "dates_out_of_bounds", SILVER_PRICES_SQL, DATES_OUT_OF_BOUNDS_SQL),
    ("upsert_daily_quotes", "ohlc_consistency", UPSERT_DAILY_QUOTES_SQL, OHLC_CONSISTENCY_SQL),
    ("key_metrics", "find_off_calendar", "SELECT * FROM key_metrics", FIND_OFF_CALENDAR_SQL),
]
QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, {_count(checked)} AS rows_checked, "
    f"{_count(found)} AS violations, {_count(found)} = 0 AS passed"
    for table, rule, checked, found in _QUALITY_CHECKS
) + "\n"

VALUATION_AT_FILING_SQL = _q(EPS_TREND + "," + DAILY_QUOTES, """
, filings AS (
  SELECT c.company_id, c.fiscal_eoq, c.filed_at, k.known_at, e.eps_ttm, CAST(k.known_at AT TIME ZONE 'UTC' AS DATE) AS d
  FROM clean_results c JOIN eps_trend e USING (company_id, fiscal_eoq)
  JOIN (SELECT a.company_id, a.fiscal_eoq, max(b.filed_at) AS known_at FROM clean_results a
    JOIN clean_results b ON b.company_id = a.company_id AND b.q BETWEEN a.q - 3 AND a.q
    GROUP BY a.company_id, a.fiscal_eoq) k USING (company_id, fiscal_eoq)),
next_quote AS (
  SELECT f.company_id, f.fiscal_eoq,
    (SELECT min(q.session_date) FROM daily_quotes q
      WHERE q.company_id = f.company_id AND q.session_date >= f.d AND q.stock_price_close IS NOT NULL) AS close_date
  FROM filings f)
SELECT f.company_id, f.fiscal_eoq, f.filed_at, f.known_at, n.close_date, q.stock_price_close AS close, f.eps_ttm,
  CASE WHEN f.eps_ttm > 0 THEN CAST(q.stock_price_close AS DOUBLE) / f.eps_ttm END AS pe
FROM filings f JOIN next_quote n USING (company_id, fiscal_eoq)
LEFT JOIN daily_quotes q ON q.company_id = f.company_id AND q.session_date = n.close_date
""").replace("\n, filings AS", ", filings AS")

MARKET_MOVERS_SQL = _q(CLEAN_RESULTS, """
, measured AS (
  UNPIVOT (SELECT company_id, fiscal_eoq, revenue, net_income, ebitda, ebit FROM clean_results)
  ON revenue, net_income, ebitda, ebit INTO NAME measure VALUE amount),
grown AS (
  SELECT s.measure, s.company_id, s.amount AS start_value, e.amount AS end_value,
    CAST(e.amount - s.amount AS DOUBLE) / CAST(abs(s.amount) AS DOUBLE) AS growth
  FROM measured s JOIN measured e ON e.company_id = s.company_id AND e.measure = s.measure
  WHERE s.fiscal_eoq = DATE '2024-09-30' AND e.fiscal_eoq = DATE '2025-09-30' AND s.amount <> 0),
placed AS (
  SELECT *, 'up' AS direction, row_number() OVER (PARTITION BY measure ORDER BY growth DESC, company_id) AS position
  FROM grown WHERE growth > 0
  UNION ALL
  SELECT *, 'down', row_number() OVER (PARTITION BY measure ORDER BY growth, company_id) FROM grown WHERE growth < 0)
SELECT measure, direction, CAST(position AS INTEGER) AS position, company_id, ticker, company_name, sector,
  start_value, end_value, growth
FROM placed JOIN silver_companies USING (company_id) WHERE position <= 10
""")

SECTOR_EPS_TREND_SQL = _q(SHARES_AT_QUARTER_END.replace(CLEAN_RESULTS, TTM, 1), """
, known AS (
  SELECT c.sector, t.company_id, t.fiscal_eoq, t.q, t.net_income_ttm AS income, s.shares_mln AS shares
  FROM ttm t JOIN shares_at_quarter_end s USING (company_id, fiscal_eoq) JOIN silver_companies c USING (company_id)
  WHERE t.net_income_ttm IS NOT NULL AND s.shares_mln > 0),
levels AS (
  SELECT sector, fiscal_eoq, count(*) AS companies, CAST(sum(income) AS DOUBLE) / CAST(sum(shares) AS DOUBLE) AS eps_ttm
  FROM known GROUP BY ALL),
changes AS (
  SELECT a.sector, a.fiscal_eoq, count(*) AS compared,
    CAST(sum(a.income) AS DOUBLE) / CAST(sum(a.shares) AS DOUBLE) AS now,
    CAST(sum(b.income) AS DOUBLE) / CAST(sum(b.shares) AS DOUBLE) AS before
  FROM known a JOIN known b ON b.company_id = a.company_id AND b.q = a.q - 4 GROUP BY ALL)
SELECT l.sector, l.fiscal_eoq, l.companies, l.eps_ttm, coalesce(c.compared, 0) AS compared,
  CASE WHEN c.before <> 0 THEN (c.now - c.before) / abs(c.before) END AS eps_ttm_yoy
FROM levels l LEFT JOIN changes c ON c.sector IS NOT DISTINCT FROM l.sector AND c.fiscal_eoq = l.fiscal_eoq
""")

RECONCILE_QUOTES_WITH_TRADES_SQL = _q(DAILY_QUOTES + "," + DAILY_BARS, """
, quotes AS (
  SELECT company_id, session_date, stock_price_close AS quote_close FROM daily_quotes
  WHERE session_date BETWEEN (SELECT min(session_date) FROM daily_bars) AND (SELECT max(session_date) FROM daily_bars))
SELECT company_id, session_date, quote_close, b.close AS trade_close,
  CASE WHEN quote_close IS NULL THEN 'no_quote' WHEN b.close IS NULL THEN 'no_trades'
       WHEN abs(quote_close - b.close) > 0.02 * b.close THEN 'differs' ELSE 'agrees' END AS status
FROM quotes FULL JOIN daily_bars b USING (company_id, session_date)
""").replace("\n, quotes AS", ", quotes AS")

_PUBLISHED = {
    "profit_margins": PROFIT_MARGINS_SQL, "margin_trend": MARGIN_TREND_SQL, "growth_qoq": GROWTH_QOQ_SQL, "growth_yoy": GROWTH_YOY_SQL,
    "valuation_score": VALUATION_SCORE_SQL, "undervalued_companies": UNDERVALUED_COMPANIES_SQL, "eps_trend": EPS_TREND_SQL,
    "sector_eps_trend": SECTOR_EPS_TREND_SQL, "sector_efficiency": SECTOR_EFFICIENCY_SQL, "dividend_analysis": DIVIDEND_ANALYSIS_SQL,
    "change_score": CHANGE_SCORE_SQL, "top_indicator_changes": TOP_INDICATOR_CHANGES_SQL, "market_movers": MARKET_MOVERS_SQL,
}
REFRESH_ANALYTICS_SQL = "\nUNION ALL\n".join(f"SELECT '{name}' AS relation, {_count(sql)} AS row_count" for name, sql in _PUBLISHED.items()) + "\n"

ROW_ACCOUNTING_SQL = _q(SILVER_COMPANIES + "," + SILVER_PRICES + """,
quote_fates AS (
  SELECT CASE WHEN NOT EXISTS (FROM silver_prices p WHERE p.company_id IS NOT DISTINCT FROM q.company_id
                AND year(p.fiscal_period) = year(session_date) AND quarter(p.fiscal_period) = quarter(session_date)) THEN 'off_calendar'
              WHEN NOT EXISTS (FROM silver_companies s WHERE s.company_id = q.company_id) THEN 'unknown_company'
              ELSE 'published' END AS fate
  FROM daily_quotes q),
report_fates AS (
  SELECT CASE WHEN EXISTS (FROM silver_companies s WHERE s.company_id = r.company_id) THEN 'published' ELSE 'unknown_company' END AS fate
  FROM silver_reports r),
fates AS (
  SELECT 'company_info' AS table_name, 'superseded' AS fate, (SELECT count(*) FROM company_info) - (SELECT count(*) FROM latest_company_rows) AS n_rows
  UNION ALL SELECT 'company_info', 'quarantined', (SELECT count(*) FROM cleansed_companies) - (SELECT count(*) FROM silver_companies)
  UNION ALL SELECT 'company_info', 'published', (SELECT count(*) FROM silver_companies)
  UNION ALL SELECT 'fin_reports', 'quarantined', (SELECT count(*) FROM fin_reports) - (SELECT count(*) FROM silver_reports)
  UNION ALL SELECT 'fin_reports', fate, count(*) FROM report_fates GROUP BY fate
  UNION ALL SELECT 'key_metrics', 'quarantined', (SELECT count(*) FROM dated_quotes WHERE session_date IS NULL)
  UNION ALL SELECT 'key_metrics', 'superseded', (SELECT count(session_date) FROM dated_quotes) - (SELECT count(*) FROM daily_quotes)
  UNION ALL SELECT 'key_metrics', fate, count(*) FROM quote_fates GROUP BY fate)""", "SELECT * FROM fates WHERE n_rows > 0")

SECTOR_INDEX_SQL = _q(SILVER_COMPANIES + "," + DAILY_QUOTES + """,
moves AS (
  SELECT q.company_id, s.sector, q.session_date, q.stock_price_close AS close,
    lag(q.stock_price_close) OVER company AS previous_close, lag(q.session_date) OVER company AS previous_date
  FROM daily_quotes q JOIN silver_companies s USING (company_id) WHERE q.stock_price_close > 0
  WINDOW company AS (PARTITION BY q.company_id ORDER BY q.session_date)),
share_counts AS (
  SELECT company_id, effective_date, max(shares_mln) AS shares FROM shares_history WHERE shares_mln IS NOT NULL GROUP BY ALL),
days AS (
  SELECT m.sector, m.session_date, count(*) AS companies,
    CAST(sum(h.shares * m.close) AS DOUBLE) / CAST(sum(h.shares * m.previous_close) AS DOUBLE) AS factor
  FROM moves m ASOF JOIN share_counts h ON h.company_id = m.company_id AND h.effective_date <= m.previous_date
  WHERE h.shares > 0 GROUP BY ALL)""", """
SELECT sector, session_date, companies, 100 * product(factor) OVER (PARTITION BY sector ORDER BY session_date) AS level FROM days
""")
