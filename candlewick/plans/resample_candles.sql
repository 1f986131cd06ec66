-- One-minute candles rolled up to epoch-aligned hours (OHLCV rules).
WITH k AS (
  SELECT symbol, epoch_ms(open_time) AS timestamp_ms,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM klines WHERE interval = '1m'
), c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, timestamp_ms
      ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM k) WHERE rn = 1
)
SELECT symbol, epoch_ms(CAST(floor(timestamp_ms / 3600000) * 3600000 AS BIGINT)) AS bucket_start,
       first(open ORDER BY timestamp_ms) AS open, max(high) AS high, min(low) AS low,
       first(close ORDER BY timestamp_ms DESC) AS close, sum(volume) AS volume, count(*) AS n_candles
FROM c GROUP BY symbol, floor(timestamp_ms / 3600000)
