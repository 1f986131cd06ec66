-- Per micro-batch: rows, distinct rows ignoring doc_id, even repeat count and ingest span.
WITH d AS (
  SELECT batch_id, ingest_ts, count(*) AS n FROM predictions
  GROUP BY ingest_ts, timestamp_ms, symbol, exchange, open, high, low, close, volume, prediction,
           batch_id)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CASE WHEN min(n) = max(n) THEN max(n) END AS copies,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM d GROUP BY batch_id
