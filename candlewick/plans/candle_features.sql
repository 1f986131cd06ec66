-- The model's feature table: rolling features over one-minute candles, incomplete rows dropped.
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
),
f AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY timestamp_ms
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM c
), r AS (
  SELECT *, CASE WHEN lag(filled) OVER (PARTITION BY symbol ORDER BY timestamp_ms) = 0 THEN NULL
                 ELSE filled / lag(filled) OVER (PARTITION BY symbol ORDER BY timestamp_ms) - 1
            END AS returns
  FROM f
), roll AS (
  SELECT symbol, timestamp_ms, open, high, low, close, volume, returns,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma_5,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
    CASE WHEN count(returns) OVER w10 = 10 THEN stddev_samp(returns) OVER w10 END AS volatility
  FROM r
  WINDOW w5 AS (PARTITION BY symbol ORDER BY timestamp_ms ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY timestamp_ms ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY symbol ORDER BY timestamp_ms ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
feat AS (
  SELECT * FROM roll WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL AND returns IS NOT NULL AND ma_5 IS NOT NULL
    AND ma_20 IS NOT NULL AND volatility IS NOT NULL
)
SELECT * FROM feat
