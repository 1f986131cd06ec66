-- Stored predictions of the 60 minutes up to the newest ingest time, both ends included.
WITH a AS (SELECT max(ingest_ts) AS t FROM predictions)
SELECT p.* FROM predictions p, a
WHERE p.ingest_ts BETWEEN a.t - INTERVAL 60 MINUTE AND a.t
