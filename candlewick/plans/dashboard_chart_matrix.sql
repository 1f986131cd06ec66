-- The chart matrix: one row per bucket of the one-minute series, one count column per label.
WITH a AS (SELECT max(ingest_ts) AS t FROM predictions),
c AS (
  SELECT CAST(floor((epoch_us(ingest_ts) // 1000) / 60000) * 60000 AS BIGINT) AS bucket_ms, prediction,
         count(*) AS count
  FROM predictions p, a
  WHERE p.ingest_ts BETWEEN a.t - INTERVAL 60 MINUTE AND a.t AND prediction IS NOT NULL
  GROUP BY 1, 2),
s AS (SELECT bucket_ms, prediction, count FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_ms ORDER BY count DESC, prediction) AS r FROM c)
  WHERE r <= 5)
SELECT bucket_ms,
  CAST(coalesce(sum(count) FILTER (WHERE prediction = 'DOWN'), 0) AS BIGINT) AS "DOWN",
  CAST(coalesce(sum(count) FILTER (WHERE prediction = 'ERROR'), 0) AS BIGINT) AS "ERROR",
  CAST(coalesce(sum(count) FILTER (WHERE prediction = 'UNKNOWN'), 0) AS BIGINT) AS "UNKNOWN",
  CAST(coalesce(sum(count) FILTER (WHERE prediction = 'UP'), 0) AS BIGINT) AS "UP"
FROM s GROUP BY bucket_ms ORDER BY bucket_ms
