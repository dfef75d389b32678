-- Expected result of constraint_violations, stated in DuckDB SQL over the warehouse tables.
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) AS rn
    FROM bars_raw r) t
  WHERE rn = 1),
staged AS (
  SELECT s.stock_id, n.symbol, n.trade_date, n.open, n.high, n.low, n.close,
         coalesce(n.volume, 0) AS volume, n.ingested_at
  FROM newest n JOIN stocks s ON s.symbol = n.symbol AND s.is_active
  WHERE (n.open > 0 AND n.high > 0 AND n.low > 0 AND n.close > 0 AND n.high >= n.low
     AND n.open BETWEEN n.low AND n.high AND n.close BETWEEN n.low AND n.high AND n.trade_date <= DATE '2026-03-10')),
v AS (
  SELECT 'daily_prices' AS table_name, 'not_null' AS rule, (SELECT count(*) FROM staged WHERE stock_id IS NULL OR trade_date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS violations
  UNION ALL SELECT 'daily_prices', 'high_low', (SELECT count(*) FROM staged WHERE high < low)
  UNION ALL SELECT 'daily_prices', 'positive', (SELECT count(*) FROM staged WHERE open <= 0 OR close <= 0)
  UNION ALL SELECT 'daily_prices', 'volume_nonnegative', (SELECT count(*) FROM staged WHERE volume < 0)
  UNION ALL SELECT 'daily_prices', 'unique_key', (SELECT count(*) - count(DISTINCT (stock_id, trade_date)) FROM staged)
  UNION ALL SELECT 'daily_prices', 'foreign_key', (SELECT count(*) FROM staged WHERE stock_id NOT IN (SELECT stock_id FROM stocks))
  UNION ALL SELECT 'stocks', 'symbol_length', (SELECT count(*) FROM stocks WHERE length(symbol) > 20)
  UNION ALL SELECT 'stocks', 'company_length', (SELECT count(*) FROM stocks WHERE length(company_name) > 150)
  UNION ALL SELECT 'stocks', 'sector_length', (SELECT count(*) FROM stocks WHERE length(sector) > 100)
  UNION ALL SELECT 'stocks', 'exchange_length', (SELECT count(*) FROM stocks WHERE length(exchange) > 50)
  UNION ALL SELECT 'stocks', 'unique_symbol', (SELECT count(*) - count(DISTINCT symbol) FROM stocks))
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations, (SELECT max(violations) > 0 FROM v) AS blocked FROM v
