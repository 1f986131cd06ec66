-- One-page request slices tiling each configured listed symbol's [start_ms, end_ms).
WITH s AS (
  SELECT *, CAST(page_limit AS BIGINT) * CASE interval WHEN '1m' THEN 60000 WHEN '5m' THEN 300000
            WHEN '1h' THEN 3600000 WHEN '1d' THEN 86400000 END AS w
  FROM crawl_settings WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL AND end_ms > start_ms),
i AS (SELECT DISTINCT settings_id, upper(regexp_replace(raw, '^[ \t]+|[ \t]+$', '', 'g')) AS symbol
      FROM (SELECT settings_id, unnest(string_split(symbols, ',')) AS raw FROM s)),
l AS (SELECT * FROM i WHERE symbol IN (SELECT symbol FROM markets)),
j AS (SELECT s.settings_id, l.symbol, s.interval, s.start_ms, s.end_ms, s.w,
             unnest(range(CAST(ceil((s.end_ms - s.start_ms) / s.w) AS BIGINT))) AS slice_no
      FROM s JOIN l ON s.settings_id = l.settings_id WHERE s.w > 0)
SELECT settings_id, symbol, interval, CAST(slice_no AS INTEGER) AS slice_no,
       start_ms + slice_no * w AS slice_start, least(start_ms + slice_no * w + w, end_ms) AS slice_end
FROM j
