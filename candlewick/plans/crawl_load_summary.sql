-- Pages fetched, usable and failed, and candles received per crawled symbol and interval.
WITH p AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
      CASE WHEN json_type(body::JSON) = 'ARRAY' THEN
        coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                              lambda x: json_type(x) = 'ARRAY')), true)
      ELSE false END
    ELSE false END AS usable
  FROM kline_pages),
e AS (
  SELECT page_id, symbol, interval, fetched_at, unnest(json_extract(body, '$[*]')) AS el,
         unnest(range(CAST(json_array_length(body::JSON) AS BIGINT))) AS page_pos
  FROM p WHERE usable),
o AS (SELECT symbol, interval, TRY_CAST(json_extract_string(el, '$[0]') AS BIGINT) AS open_ms FROM e),
c AS (SELECT symbol, interval, count(*) AS candles, count(DISTINCT open_ms) AS distinct_candles,
             min(open_ms) AS first_open_ms, max(open_ms) AS last_open_ms FROM o GROUP BY ALL),
g AS (SELECT symbol, interval, count(*) AS pages, CAST(sum(CAST(usable AS INTEGER)) AS BIGINT) AS ok_pages
      FROM p GROUP BY ALL)
SELECT g.symbol, g.interval, pages, ok_pages, pages - ok_pages AS failed_pages,
       coalesce(candles, 0) AS candles, coalesce(distinct_candles, 0) AS distinct_candles,
       first_open_ms, last_open_ms
FROM g LEFT JOIN c ON g.symbol = c.symbol AND g.interval = c.interval
