-- Expected result of seed_stocks, stated in DuckDB SQL over the warehouse tables.
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seed_pos) AS rn FROM listing_seed) t WHERE rn = 1),
new AS (SELECT * FROM first WHERE symbol NOT IN (SELECT symbol FROM stocks))
SELECT stock_id, symbol, company_name, sector, exchange, is_active, created_at FROM stocks
UNION ALL
SELECT (SELECT max(stock_id) FROM stocks) + row_number() OVER (ORDER BY symbol), symbol, company_name, sector,
       coalesce(exchange, 'NSE'), true, TIMESTAMPTZ '2026-03-10 14:00:00+00' FROM new
