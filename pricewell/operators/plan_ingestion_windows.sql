-- Expected result of plan_ingestion_windows, stated in DuckDB SQL over the warehouse tables.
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
  FROM plans)
SELECT request_id, mode, window_start, window_end, error FROM planned
