-- Totals of one evaluator poll over the 200 newest stored predictions.
WITH n AS (SELECT * FROM predictions ORDER BY ingest_ts DESC NULLS LAST, doc_id LIMIT 200),
ev AS (
  SELECT * FROM n
  WHERE symbol IS NOT NULL AND symbol <> '' AND close IS NOT NULL AND close <> 0
    AND NOT isnan(close) AND timestamp_ms IS NOT NULL AND timestamp_ms <> 0
    AND prediction IS NOT NULL AND prediction <> ''),
o AS (
  SELECT *, lag(close) OVER w AS prev_close, row_number() OVER w AS rn FROM ev
  WINDOW w AS (PARTITION BY symbol ORDER BY timestamp_ms, ingest_ts NULLS FIRST, doc_id)),
g AS (SELECT count(*) AS graded,
             coalesce(sum(CASE WHEN (prediction = 'UP' AND close > prev_close)
                                 OR (prediction = 'DOWN' AND close < prev_close) THEN 1 ELSE 0 END), 0)
             AS correct
      FROM o WHERE rn > 1)
SELECT (SELECT count(*) FROM n) AS rows_read, (SELECT count(*) FROM ev) AS evaluable,
       g.graded, CAST(g.correct AS BIGINT) AS correct,
       CASE WHEN g.graded > 0 THEN CAST(g.correct AS DOUBLE) / g.graded END AS accuracy
FROM g
