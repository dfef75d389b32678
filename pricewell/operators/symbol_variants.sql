-- Expected result of symbol_variants, stated in DuckDB SQL over the warehouse tables.
WITH landed AS (
  SELECT symbol, count(*) AS landed_rows, max(trade_date) AS latest_trade_date FROM bars_raw
  WHERE symbol NOT IN (SELECT symbol FROM stocks) GROUP BY symbol)
SELECT l.symbol AS landed_symbol, s.stock_id, s.symbol AS stock_symbol, l.landed_rows, l.latest_trade_date
FROM landed l JOIN stocks s ON upper(regexp_replace(s.symbol, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(l.symbol, '^\s+|\s+$', '', 'g'))
