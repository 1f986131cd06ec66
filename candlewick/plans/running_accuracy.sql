-- Running graded and correct counts across all symbols in global candle-time order.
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
SELECT doc_id, symbol, timestamp_ms, correct,
  count(*) OVER w AS total,
  CAST(sum(CAST(correct AS INTEGER)) OVER w AS BIGINT) AS correct_total,
  CAST(sum(CAST(correct AS INTEGER)) OVER w AS DOUBLE) / count(*) OVER w AS accuracy
FROM g
WINDOW w AS (ORDER BY timestamp_ms, symbol, ingest_ts NULLS FIRST, doc_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
