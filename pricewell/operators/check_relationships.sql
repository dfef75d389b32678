-- Expected result of check_relationships, stated in DuckDB SQL over the warehouse tables.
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
     AND n.open BETWEEN n.low AND n.high AND n.close BETWEEN n.low AND n.high AND n.trade_date <= DATE '2026-03-10'))
SELECT 'daily_prices.stock_id -> stocks.stock_id' AS name, (SELECT count(*) FROM staged c WHERE c.stock_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks p WHERE p.stock_id = c.stock_id)) AS orphan_rows
UNION ALL SELECT 'watch_entries.stock_id -> stocks.stock_id', (SELECT count(*) FROM watch_entries c WHERE c.stock_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks p WHERE p.stock_id = c.stock_id))
UNION ALL SELECT 'watch_entries.user_id -> app_users.user_id', (SELECT count(*) FROM watch_entries c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users p WHERE p.user_id = c.user_id))
UNION ALL SELECT 'bars_raw.symbol -> stocks.symbol', (SELECT count(*) FROM bars_raw c WHERE c.symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks p WHERE p.symbol = c.symbol))
