-- One row per group of prediction rows equal in all columns but doc_id, with the group size.
SELECT min(doc_id) AS doc_id, ingest_ts, timestamp_ms, symbol, exchange, open, high, low, close,
       volume, prediction, batch_id, count(*) AS copies
FROM predictions
GROUP BY ingest_ts, timestamp_ms, symbol, exchange, open, high, low, close, volume, prediction,
         batch_id
