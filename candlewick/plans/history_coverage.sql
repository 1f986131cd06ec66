-- Span, candle count, repeats and missing intervals of each history series.
WITH k AS (
  SELECT *, CASE interval WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '1h' THEN 3600000
                          WHEN '1d' THEN 86400000 END AS iv
  FROM klines WHERE interval IN ('1m', '5m', '1h', '1d')),
a AS (SELECT symbol, interval, any_value(iv) AS iv, count(*) AS rows,
             count(DISTINCT open_time) AS distinct_times, min(open_time) AS first_open,
             max(open_time) AS last_open,
             CAST(sum(CASE WHEN close IS NULL OR isnan(close) THEN 1 ELSE 0 END) AS BIGINT) AS null_close_rows
      FROM k GROUP BY symbol, interval)
SELECT symbol, interval, rows, distinct_times, rows - distinct_times AS extra_rows, first_open,
       last_open,
       CAST(floor((epoch_ms(last_open) - epoch_ms(first_open)) / iv) + 1 - distinct_times AS BIGINT) AS missing,
       null_close_rows
FROM a
