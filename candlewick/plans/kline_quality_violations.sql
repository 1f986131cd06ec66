-- One row per history row and broken price, volume or time rule (NaN counts as missing).
WITH k AS (
  SELECT *,
    (open IS NULL OR isnan(open)) AS mo, (high IS NULL OR isnan(high)) AS mh,
    (low IS NULL OR isnan(low)) AS ml, (close IS NULL OR isnan(close)) AS mc,
    (volume IS NULL OR isnan(volume)) AS mv,
    CAST(CASE interval WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '1h' THEN 3600000
                       WHEN '1d' THEN 86400000 END AS BIGINT) AS iv
  FROM klines),
r AS (
  SELECT 'missing_price' AS rule, * FROM k WHERE mo OR mh OR ml OR mc
  UNION ALL SELECT 'nonpositive_price', * FROM k
    WHERE (NOT mo AND open <= 0) OR (NOT mh AND high <= 0) OR (NOT ml AND low <= 0) OR (NOT mc AND close <= 0)
  UNION ALL SELECT 'range', * FROM k
    WHERE NOT (mo OR mh OR ml OR mc)
      AND (high < low OR high < greatest(open, close) OR low > least(open, close))
  UNION ALL SELECT 'missing_volume', * FROM k WHERE mv
  UNION ALL SELECT 'negative_volume', * FROM k WHERE NOT mv AND volume < 0
  UNION ALL SELECT 'bad_interval', * FROM k WHERE interval NOT IN ('1m', '5m', '1h', '1d')
  UNION ALL SELECT 'close_time', * FROM k
    WHERE iv IS NOT NULL AND epoch_us(close_time) <> epoch_us(open_time) + iv * 1000 - 1000)
SELECT rule, symbol, interval, open_time, open, high, low, close, volume, close_time,
       quote_asset_volume, num_trades, taker_buy_base, taker_buy_quote, ignore
FROM r
