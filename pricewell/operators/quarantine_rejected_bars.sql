-- Expected result of quarantine_rejected_bars, stated in DuckDB SQL over the warehouse tables.
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) AS rn
    FROM bars_raw r) t
  WHERE rn = 1),
sym AS (SELECT symbol, bool_or(is_active) AS active FROM stocks GROUP BY symbol),
tagged AS (
  SELECT n.*, CASE
    WHEN s.symbol IS NULL THEN 'unknown_symbol'
    WHEN NOT s.active THEN 'inactive_stock'
    WHEN n.open IS NULL OR n.high IS NULL OR n.low IS NULL OR n.close IS NULL THEN 'null_price'
    WHEN n.open <= 0 OR n.high <= 0 OR n.low <= 0 OR n.close <= 0 THEN 'non_positive_price'
    WHEN n.high < n.low THEN 'high_below_low'
    WHEN n.open < n.low OR n.open > n.high THEN 'open_outside_range'
    WHEN n.close < n.low OR n.close > n.high THEN 'close_outside_range'
    WHEN n.trade_date > DATE '2026-03-10' THEN 'future_date' END AS reason
  FROM newest n LEFT JOIN sym s ON s.symbol = n.symbol)
SELECT symbol, trade_date, id, reason, open, high, low, close, volume FROM tagged WHERE reason IS NOT NULL
