-- Stored predictions the evaluator can grade.
SELECT * FROM predictions
WHERE symbol IS NOT NULL AND symbol <> '' AND close IS NOT NULL AND close <> 0
  AND NOT isnan(close) AND timestamp_ms IS NOT NULL AND timestamp_ms <> 0
  AND prediction IS NOT NULL AND prediction <> ''
