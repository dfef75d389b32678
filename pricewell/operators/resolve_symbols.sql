-- Expected result of resolve_symbols, stated in DuckDB SQL over the warehouse tables.
WITH tok AS (
  SELECT request_id, upper(regexp_replace(t.tok, '^\s+|\s+$', '', 'g')) AS symbol, t.p AS p
  FROM (SELECT request_id, unnest(string_split(symbols_text, ',')) AS tok, generate_subscripts(string_split(symbols_text, ','), 1) AS p
        FROM load_requests WHERE symbols_text IS NOT NULL) t),
tok1 AS (SELECT request_id, symbol, min(p) AS p FROM tok WHERE symbol <> '' GROUP BY 1, 2),
byup AS (SELECT upper(symbol) AS symbol, min(stock_id) AS stock_id FROM stocks GROUP BY 1),
listed AS (
  SELECT t.request_id, CAST(row_number() OVER (PARTITION BY t.request_id ORDER BY t.p) AS INTEGER) AS pos, t.symbol, b.stock_id
  FROM tok1 t LEFT JOIN byup b ON b.symbol = t.symbol),
blank AS (SELECT request_id FROM load_requests WHERE request_id NOT IN (SELECT request_id FROM tok1)),
everything AS (
  SELECT b.request_id, CAST(row_number() OVER (PARTITION BY b.request_id ORDER BY s.symbol) AS INTEGER) AS pos, s.symbol, s.stock_id
  FROM blank b CROSS JOIN stocks s WHERE s.is_active),
resolved AS (SELECT *, stock_id IS NOT NULL AS known FROM (SELECT * FROM listed UNION ALL SELECT * FROM everything) u)
SELECT request_id, pos, symbol, stock_id, known FROM resolved
