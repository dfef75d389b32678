-- Expected result of normalize_bars, stated in DuckDB SQL over the warehouse tables.
WITH t AS (
  SELECT *, CASE WHEN regexp_matches(substr(bar_time, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(substr(bar_time, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM bar_downloads)
SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS symbol, d AS trade_date,
  CAST(round(try_cast(regexp_replace(open_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS open,
  CAST(round(try_cast(regexp_replace(high_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS high,
  CAST(round(try_cast(regexp_replace(low_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS low,
  CAST(round(try_cast(regexp_replace(close_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)), 4) AS DECIMAL(14,4)) AS close,
  CAST(trunc(try_cast(regexp_replace(volume_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS volume,
  'feed_a' AS source, batch_id, fetched_at
FROM t WHERE d IS NOT NULL AND close_text IS NOT NULL AND lower(regexp_replace(close_text, '^\s+|\s+$', '', 'g')) NOT IN ('nan', '+nan', '-nan')
