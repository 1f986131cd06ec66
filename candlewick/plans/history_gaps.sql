-- Every hole in each history series: first and last missing open time and missing candles.
WITH k AS (
  SELECT DISTINCT symbol, interval, epoch_ms(open_time) AS t,
         CAST(CASE interval WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '1h' THEN 3600000
                            WHEN '1d' THEN 86400000 END AS BIGINT) AS iv
  FROM klines WHERE interval IN ('1m', '5m', '1h', '1d')),
p AS (SELECT *, lag(t) OVER (PARTITION BY symbol, interval ORDER BY t) AS prev FROM k)
SELECT symbol, interval, epoch_ms(prev + iv) AS gap_start, epoch_ms(t - iv) AS gap_end,
       CAST(floor((t - prev) / iv) - 1 AS BIGINT) AS missing_candles
FROM p WHERE prev IS NOT NULL AND t - prev > iv
