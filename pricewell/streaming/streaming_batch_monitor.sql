-- Expected result of streaming_batch_monitor, stated in DuckDB SQL over the warehouse tables.
WITH nd AS (
  SELECT *, CASE WHEN regexp_matches(substr(bar_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM bar_downloads),
norm_unused AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS symbol, d AS trade_date,
    CAST(round(try_cast(regexp_replace(open_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS open,
    CAST(round(try_cast(regexp_replace(high_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS high,
    CAST(round(try_cast(regexp_replace(low_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS low,
    CAST(round(try_cast(regexp_replace(close_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS close,
    CAST(trunc(try_cast(regexp_replace(volume_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS volume,
    batch_id, fetched_at
  FROM nd WHERE d IS NOT NULL AND close_text IS NOT NULL AND lower(regexp_replace(close_text, '^\s+|\s+$', '', 'g')) NOT IN ('nan', '+nan', '-nan')),
tagged AS (
  SELECT batch_id, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS symbol, fetched_at,
    CASE WHEN d IS NULL THEN 'bad_date' WHEN close_text IS NULL OR lower(regexp_replace(close_text, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN 'missing_close' END AS reason
  FROM nd)
SELECT batch_id, count(*) AS rows_received, count(*) FILTER (WHERE reason IS NULL) AS rows_kept,
  count(*) FILTER (WHERE reason = 'bad_date') AS dropped_bad_date, count(*) FILTER (WHERE reason = 'missing_close') AS dropped_missing_close,
  count(DISTINCT symbol) FILTER (WHERE reason IS NULL) AS symbols, max(fetched_at) AS last_fetched_at
FROM tagged GROUP BY batch_id
