-- Steps, trades, wins, summed log gains and greatest fall of following the predictions, per symbol.
WITH ev AS (
  SELECT * FROM predictions
  WHERE symbol <> '' AND close > 0 AND isfinite(close) AND timestamp_ms <> 0 AND prediction <> ''),
o AS (
  SELECT *, lead(close) OVER w AS next, row_number() OVER w AS rn,
    CASE prediction WHEN 'UP' THEN 1 WHEN 'DOWN' THEN -1 ELSE 0 END AS side
  FROM ev WINDOW w AS (PARTITION BY symbol ORDER BY timestamp_ms, ingest_ts NULLS FIRST, doc_id)),
g AS (
  SELECT *, sum(side * ln(next / close)) OVER (PARTITION BY symbol ORDER BY rn) AS total
  FROM o WHERE next IS NOT NULL),
d AS (
  SELECT *, greatest(0, max(total) OVER (PARTITION BY symbol ORDER BY rn)) - total AS fall FROM g)
SELECT symbol, count(*) AS steps, count(*) FILTER (side <> 0) AS trades,
  count(*) FILTER (side <> 0 AND sign(next - close) = side) AS wins,
  max_by(total, rn) AS log_return, greatest(0, max(fall)) AS max_drawdown
FROM d GROUP BY symbol
