-- Correlation of the hourly returns of each pair of markets with at least three common hours.
WITH closes AS (
  SELECT symbol, CAST(floor(timestamp_ms / 3600000) AS BIGINT) AS hour, close FROM predictions
  WHERE symbol <> '' AND close > 0 AND isfinite(close) AND timestamp_ms <> 0 AND prediction <> ''
  QUALIFY row_number() OVER (PARTITION BY symbol, hour ORDER BY timestamp_ms DESC, ingest_ts DESC NULLS LAST, doc_id DESC) = 1),
returns AS (
  SELECT now.symbol, now.hour, round(ln(now.close / old.close), 10) AS ret
  FROM closes now JOIN closes old ON now.symbol = old.symbol AND now.hour = old.hour + 1)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
  CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM returns a JOIN returns b ON a.hour = b.hour AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 3
