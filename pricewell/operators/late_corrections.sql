-- Expected result of late_corrections, stated in DuckDB SQL over the warehouse tables.
WITH d AS (SELECT DISTINCT ON (id) * FROM bars_raw),
o AS (SELECT *, row_number() OVER w AS n, lag(close) OVER w AS prev_close
      FROM d WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY ingested_at, id))
SELECT id, symbol, trade_date, ingested_at, CAST(date_diff('day', trade_date, (DATE '1970-01-01' + CAST(floor(epoch_us(ingested_at) / 86400000000) AS INTEGER))) AS INTEGER) AS lag_days,
       n > 1 AS is_revision, n > 1 AND close IS DISTINCT FROM prev_close AS changed_close
FROM o WHERE date_diff('day', trade_date, (DATE '1970-01-01' + CAST(floor(epoch_us(ingested_at) / 86400000000) AS INTEGER))) > 7
