-- The one-minute bucket counts of the last 60 minutes with every bucket and label present.
WITH a AS (SELECT max(ingest_ts) AS t FROM predictions),
rng AS (SELECT p.* FROM predictions p, a
        WHERE p.ingest_ts BETWEEN a.t - INTERVAL 60 MINUTE AND a.t AND prediction IS NOT NULL),
c AS (
  SELECT CAST(floor((epoch_us(ingest_ts) // 1000) / 60000) * 60000 AS BIGINT) AS bucket_ms, prediction,
         count(*) AS count FROM rng GROUP BY 1, 2),
top AS (SELECT bucket_ms, prediction, count FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_ms ORDER BY count DESC, prediction) AS r FROM c)
  WHERE r <= 5),
labels AS (SELECT prediction FROM rng UNION SELECT unnest(['UP', 'DOWN', 'UNKNOWN', 'ERROR'])),
bounds AS (SELECT CAST(floor(((epoch_us(t) // 1000) - 3600000) / 60000) * 60000 AS BIGINT) AS lo,
                  CAST(floor((epoch_us(t) // 1000) / 60000) * 60000 AS BIGINT) AS hi FROM a),
buckets AS (SELECT unnest(range(lo, hi + 1, 60000)) AS bucket_ms FROM bounds)
SELECT b.bucket_ms, l.prediction, CAST(coalesce(top.count, 0) AS BIGINT) AS count
FROM buckets b CROSS JOIN labels l
LEFT JOIN top ON top.bucket_ms = b.bucket_ms AND top.prediction = l.prediction
