-- Graded count, correct count and accuracy per UTC hour of candle time.
WITH ev AS (
  SELECT * FROM predictions
  WHERE symbol IS NOT NULL AND symbol <> '' AND close IS NOT NULL AND close <> 0
    AND NOT isnan(close) AND timestamp_ms IS NOT NULL AND timestamp_ms <> 0
    AND prediction IS NOT NULL AND prediction <> ''),
o AS (
  SELECT *, lag(close) OVER w AS prev_close, row_number() OVER w AS rn FROM ev
  WINDOW w AS (PARTITION BY symbol ORDER BY timestamp_ms, ingest_ts NULLS FIRST, doc_id)),
g AS (
  SELECT *, coalesce((prediction = 'UP' AND close > prev_close)
                     OR (prediction = 'DOWN' AND close < prev_close), false) AS correct
  FROM o WHERE rn > 1)
SELECT CAST(floor(timestamp_ms / 3600000) * 3600000 AS BIGINT) AS hour_ms, count(*) AS graded,
       CAST(sum(CAST(correct AS INTEGER)) AS BIGINT) AS correct,
       CAST(sum(CAST(correct AS INTEGER)) AS DOUBLE) / count(*) AS accuracy
FROM g GROUP BY 1
