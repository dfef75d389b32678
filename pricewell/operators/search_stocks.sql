-- Expected result of search_stocks, stated in DuckDB SQL over the warehouse tables.
SELECT stock_id, symbol, company_name FROM stocks WHERE is_active AND (contains(lower(symbol), 'ka') OR contains(lower(company_name), 'ka'))
