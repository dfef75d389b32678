-- Expected result of valid_bars, stated in DuckDB SQL over the warehouse tables.
SELECT * FROM bars_raw WHERE (open > 0 AND high > 0 AND low > 0 AND close > 0 AND high >= low
     AND open BETWEEN low AND high AND close BETWEEN low AND high AND trade_date <= DATE '2026-03-10')
