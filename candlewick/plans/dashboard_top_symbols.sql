-- The 10 symbols with the most stored predictions in the last 60 minutes.
WITH a AS (SELECT max(ingest_ts) AS t FROM predictions),
c AS (SELECT symbol, count(*) AS count FROM predictions p, a
      WHERE p.ingest_ts BETWEEN a.t - INTERVAL 60 MINUTE AND a.t AND symbol IS NOT NULL
      GROUP BY symbol)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, symbol) AS INTEGER) AS rank, symbol, count
  FROM c) WHERE rank <= 10
