-- Expected result of dedupe_latest, stated in DuckDB SQL over the warehouse tables.
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) AS rn
    FROM bars_raw r) t
  WHERE rn = 1)
SELECT id, symbol, trade_date, open, high, low, close, volume, source, ingested_at, batch_id FROM newest
