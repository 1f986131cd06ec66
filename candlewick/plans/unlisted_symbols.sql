-- Symbols of klines and predictions that equal no listed market symbol, with row counts.
SELECT 'klines' AS source, symbol, count(*) AS rows FROM klines
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM markets) GROUP BY symbol
UNION ALL
SELECT 'predictions' AS source, symbol, count(*) AS rows FROM predictions
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM markets) GROUP BY symbol
