-- Top 5 prediction labels of the last 15 minutes with their share of all labelled rows.
WITH a AS (SELECT max(ingest_ts) AS t FROM predictions),
c AS (
  SELECT prediction, count(*) AS count FROM predictions p, a
  WHERE p.ingest_ts BETWEEN a.t - INTERVAL 15 MINUTE AND a.t AND prediction IS NOT NULL
  GROUP BY prediction),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, prediction) AS INTEGER) AS rank,
         prediction, count, count / sum(count) OVER () AS share FROM c)
SELECT rank, prediction, count, CAST(share AS DOUBLE) AS share FROM r WHERE rank <= 5
