-- Each usable page checked against the cursor paging rule.
WITH p AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
      CASE WHEN json_type(body::JSON) = 'ARRAY' THEN
        coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                              lambda x: json_type(x) = 'ARRAY')), true)
      ELSE false END
    ELSE false END AS usable
  FROM kline_pages),
o AS (
  SELECT *, list_transform(json_extract(body, '$[*]'),
                           lambda x: TRY_CAST(json_extract_string(x, '$[0]') AS BIGINT)) AS opens
  FROM p WHERE usable)
SELECT page_id, symbol, interval, start_time, CAST(len(opens) AS INTEGER) AS n_candles,
  list_min(opens) AS first_open_ms, list_max(opens) AS last_open_ms,
  list_max(opens) + 1 AS next_start, len(opens) < page_limit AS is_last,
  CASE WHEN start_time IS NULL THEN true
       ELSE coalesce(list_bool_and(list_transform(opens, lambda x: x >= start_time)), true)
            AND NOT list_contains(list_transform(opens, lambda x: x IS NULL), true) END AS cursor_ok
FROM o
