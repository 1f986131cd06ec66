-- Crawled pages that cannot be decoded, with the reason.
WITH p AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
      CASE WHEN json_type(body::JSON) = 'ARRAY' THEN
        coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                              lambda x: json_type(x) = 'ARRAY')), true)
      ELSE false END
    ELSE false END AS usable
  FROM kline_pages)
SELECT page_id, symbol, interval, start_time, status,
  CASE WHEN status <> 200 THEN 'http_status'
       WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'no_body'
       ELSE 'bad_json' END AS reason
FROM p WHERE NOT usable
