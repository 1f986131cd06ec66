-- Pages the cursor crawler would fetch (limit 1000) from a stand-in API serving the history.
WITH o AS (SELECT symbol, interval, epoch_ms(open_time) AS open_ms FROM klines),
b AS (SELECT min(open_ms) AS lo, max(open_ms) + 1 AS hi FROM o),
series AS (SELECT DISTINCT symbol, interval FROM o),
t AS (SELECT DISTINCT o.symbol, o.interval, o.open_ms FROM o, b WHERE o.open_ms >= b.lo AND o.open_ms < b.hi),
r AS (SELECT *, (row_number() OVER (PARTITION BY symbol, interval ORDER BY open_ms) - 1) // 1000 AS page_no FROM t),
pg AS (SELECT symbol, interval, page_no, count(*) AS n, min(open_ms) AS f, max(open_ms) AS l FROM r GROUP BY ALL),
full_pages AS (
  SELECT symbol, interval, CAST(page_no AS INTEGER) AS page_no,
         coalesce(lag(l) OVER (PARTITION BY symbol, interval ORDER BY page_no) + 1, (SELECT lo FROM b)) AS cursor_ms,
         CAST(n AS INTEGER) AS n_candles, f AS first_open_ms, l AS last_open_ms FROM pg),
tot AS (SELECT s.symbol, s.interval, coalesce(sum(n), 0) AS n, max(l) AS l
        FROM series s LEFT JOIN pg ON s.symbol = pg.symbol AND s.interval = pg.interval GROUP BY ALL)
SELECT * FROM full_pages
UNION ALL
SELECT symbol, interval, CAST(n // 1000 AS INTEGER), coalesce(l + 1, (SELECT lo FROM b)), 0,
       CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
FROM tot WHERE n % 1000 = 0
