-- Expected result of latest_loaded_dates, stated in DuckDB SQL over the warehouse tables.
SELECT symbol, max(trade_date) AS latest_trade_date FROM bars_raw GROUP BY symbol
