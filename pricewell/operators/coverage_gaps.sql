-- Expected result of coverage_gaps, stated in DuckDB SQL over the warehouse tables.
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
cal AS (SELECT DISTINCT trade_date FROM staged),
sp AS (SELECT stock_id, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS staged_days FROM staged GROUP BY 1)
SELECT sp.stock_id, sp.first_date, sp.last_date, sp.staged_days,
       (SELECT count(*) FROM cal WHERE cal.trade_date BETWEEN sp.first_date AND sp.last_date) - sp.staged_days AS missing_days
FROM sp
