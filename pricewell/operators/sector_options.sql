-- Expected result of sector_options, stated in DuckDB SQL over the warehouse tables.
SELECT sector, CAST(row_number() OVER (ORDER BY sector) AS INTEGER) AS rank
FROM (SELECT DISTINCT sector FROM stocks WHERE is_active AND sector IS NOT NULL AND sector <> '') t
