-- Newest stored prediction of each of the 50 most frequent symbols, newest first.
WITH c AS (SELECT symbol, count(*) AS n FROM predictions WHERE symbol IS NOT NULL GROUP BY symbol),
top AS (SELECT symbol FROM c ORDER BY n DESC, symbol LIMIT 50),
newest AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.symbol
      ORDER BY ingest_ts DESC NULLS LAST, timestamp_ms DESC NULLS LAST, doc_id) AS r
    FROM predictions p JOIN top USING (symbol)) WHERE r = 1)
SELECT CAST(row_number() OVER (ORDER BY ingest_ts DESC NULLS LAST, timestamp_ms DESC NULLS LAST,
                                        symbol) AS INTEGER) AS pos,
       ingest_ts, symbol, exchange, open, high, low, close, volume, prediction
FROM newest
