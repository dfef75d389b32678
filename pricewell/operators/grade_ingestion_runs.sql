-- Expected result of grade_ingestion_runs, stated in DuckDB SQL over the warehouse tables.
WITH req AS (
  SELECT *, (DATE '1970-01-01' + CAST(floor(epoch_us(requested_at) / 86400000000) AS INTEGER)) AS today,
    NOT (start_text IS NULL OR regexp_replace(start_text, '^\s+|\s+$', '', 'g') = '') AS s_present,
    NOT (end_text IS NULL OR regexp_replace(end_text, '^\s+|\s+$', '', 'g') = '') AS e_present,
    CASE WHEN regexp_matches(regexp_replace(start_text, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(start_text, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS s_date,
    CASE WHEN regexp_matches(regexp_replace(end_text, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(end_text, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS e_date
  FROM load_requests),
p0 AS (
  SELECT *, s_present OR e_present AS explicit,
    coalesce(e_date, today) AS end0,
    (SELECT count(*) = 0 FROM bars_raw) AS raw_empty
  FROM req),
p1 AS (
  SELECT *, coalesce(s_date, CAST(end0 - INTERVAL 365 DAY AS DATE)) AS start1, least(end0, today) AS end1 FROM p0),
plans AS (
  SELECT request_id, batch_id, requested_at,
    CASE WHEN (s_present AND s_date IS NULL) OR (e_present AND e_date IS NULL) THEN 'bad_date'
         WHEN explicit AND start1 > today THEN 'future_start'
         WHEN explicit AND start1 > end1 THEN 'start_after_end' END AS error,
    CASE WHEN explicit THEN 'BACKFILL_RANGE' WHEN raw_empty THEN 'BACKFILL' ELSE 'INCREMENTAL' END AS mode0,
    CASE WHEN explicit THEN start1 WHEN raw_empty THEN CAST(today - INTERVAL 365 DAY AS DATE) ELSE CAST(today - INTERVAL 7 DAY AS DATE) END AS ws0,
    CASE WHEN explicit THEN end1 ELSE today END AS we0
  FROM p1),
planned AS (
  SELECT request_id, batch_id, requested_at, error,
    CASE WHEN error IS NULL THEN mode0 END AS mode,
    CASE WHEN error IS NULL THEN ws0 END AS window_start,
    CASE WHEN error IS NULL THEN we0 END AS window_end
  FROM plans), tok AS (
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
resolved AS (SELECT *, stock_id IS NOT NULL AS known FROM (SELECT * FROM listed UNION ALL SELECT * FROM everything) u), unknown AS (
  SELECT request_id, 'unknown symbols: ' || string_agg(symbol, ', ' ORDER BY pos) AS msg FROM resolved WHERE NOT known GROUP BY 1),
runnable AS (
  SELECT p.* FROM planned p LEFT JOIN unknown u ON u.request_id = p.request_id WHERE p.error IS NULL AND u.msg IS NULL), nd AS (
  SELECT *, CASE WHEN regexp_matches(substr(bar_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM bar_downloads),
norm AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS symbol, d AS trade_date,
    CAST(round(try_cast(regexp_replace(open_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS open,
    CAST(round(try_cast(regexp_replace(high_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS high,
    CAST(round(try_cast(regexp_replace(low_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS low,
    CAST(round(try_cast(regexp_replace(close_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS close,
    CAST(trunc(try_cast(regexp_replace(volume_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS volume,
    batch_id, fetched_at
  FROM nd WHERE d IS NOT NULL AND close_text IS NOT NULL AND lower(regexp_replace(close_text, '^\s+|\s+$', '', 'g')) NOT IN ('nan', '+nan', '-nan')),
per AS (
  SELECT r.request_id, n.symbol, count(*) AS n FROM norm n JOIN runnable r ON r.batch_id = n.batch_id
  JOIN resolved s ON s.request_id = r.request_id AND s.symbol = n.symbol
  WHERE n.trade_date BETWEEN r.window_start AND r.window_end GROUP BY 1, 2),
sym AS (SELECT s.*, p.n FROM resolved s JOIN runnable r ON r.request_id = s.request_id LEFT JOIN per p ON p.request_id = s.request_id AND p.symbol = s.symbol),
g AS (
  SELECT request_id, CAST(count(*) AS INTEGER) AS total, CAST(count(n) AS INTEGER) AS ok, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
         string_agg(CASE WHEN n IS NULL THEN symbol END, ', ' ORDER BY pos) AS failed_list
  FROM sym GROUP BY 1)
SELECT r.request_id, r.batch_id, coalesce(g.total, 0) AS symbols_total, coalesce(g.ok, 0) AS symbols_ok,
  CAST(coalesce(g.total, 0) - coalesce(g.ok, 0) AS INTEGER) AS symbols_failed, coalesce(g.rows, 0) AS rows,
  CASE WHEN coalesce(g.total, 0) = 0 THEN 'FAILED' WHEN g.total - g.ok = 0 THEN 'SUCCESS'
       WHEN (g.total - g.ok) / g.total > 0.4 THEN 'FAILED' ELSE 'PARTIAL' END AS status,
  'window ' || r.mode || ' ' || strftime(r.window_start, '%Y-%m-%d') || ' -> ' || strftime(r.window_end, '%Y-%m-%d') || ';' ||
  CASE WHEN coalesce(g.total, 0) - coalesce(g.ok, 0) = 0 THEN ' all symbols ok' ELSE ' failed symbols: ' || coalesce(g.failed_list, '') END AS message
FROM runnable r LEFT JOIN g ON g.request_id = r.request_id
