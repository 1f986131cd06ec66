-- Predictions whose candle is more than two minutes older than their fetch time.
SELECT doc_id, symbol, ingest_ts, timestamp_ms, (epoch_us(ingest_ts) // 1000) - timestamp_ms AS age_ms,
       prediction
FROM predictions
WHERE ingest_ts IS NOT NULL AND timestamp_ms IS NOT NULL
  AND (epoch_us(ingest_ts) // 1000) - timestamp_ms > 120000
