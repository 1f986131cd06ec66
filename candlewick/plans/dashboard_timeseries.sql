-- Per one-minute bucket of ingest time, the top 5 label counts over the last 60 minutes.
WITH a AS (SELECT max(ingest_ts) AS t FROM predictions),
c AS (
  SELECT CAST(floor((epoch_us(ingest_ts) // 1000) / 60000) * 60000 AS BIGINT) AS bucket_ms, prediction,
         count(*) AS count
  FROM predictions p, a
  WHERE p.ingest_ts BETWEEN a.t - INTERVAL 60 MINUTE AND a.t AND prediction IS NOT NULL
  GROUP BY 1, 2)
SELECT bucket_ms, prediction, count FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_ms ORDER BY count DESC, prediction) AS r FROM c)
WHERE r <= 5
