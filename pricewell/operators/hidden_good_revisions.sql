-- Expected result of hidden_good_revisions, stated in DuckDB SQL over the warehouse tables.
WITH bars AS (
  SELECT r.*, coalesce((open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low
     AND open BETWEEN low AND high AND close BETWEEN low AND high AND trade_date <= DATE '2026-03-10'), false) AS valid
  FROM bars_raw r WHERE r.symbol IN (SELECT symbol FROM stocks WHERE is_active)),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) AS rn FROM bars),
good AS (
  SELECT symbol, trade_date, id, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingested_at DESC, id DESC) AS rn
  FROM bars WHERE valid)
SELECT o.symbol, o.trade_date, o.id AS newest_id, g.id AS last_good_id,
       (SELECT count(DISTINCT b.id) FROM bars b WHERE b.symbol = o.symbol AND b.trade_date = o.trade_date) AS landings
FROM ordered o JOIN good g ON g.symbol = o.symbol AND g.trade_date = o.trade_date AND g.rn = 1
WHERE o.rn = 1 AND NOT o.valid
