-- The 200 newest stored predictions re-sorted into candle-time order.
WITH n AS (SELECT * FROM predictions ORDER BY ingest_ts DESC NULLS LAST, doc_id LIMIT 200)
SELECT CAST(row_number() OVER (ORDER BY timestamp_ms NULLS FIRST, ingest_ts DESC NULLS LAST, doc_id)
            AS INTEGER) AS pos, *
FROM n
