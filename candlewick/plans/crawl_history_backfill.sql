-- Candle history rows decoded from every usable crawled page, one per candle element.
WITH p AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
      CASE WHEN json_type(body::JSON) = 'ARRAY' THEN
        coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                              lambda x: json_type(x) = 'ARRAY')), true)
      ELSE false END
    ELSE false END AS usable
  FROM kline_pages),
e AS (
  SELECT page_id, symbol, interval, fetched_at, unnest(json_extract(body, '$[*]')) AS el,
         unnest(range(CAST(json_array_length(body::JSON) AS BIGINT))) AS page_pos
  FROM p WHERE usable),
d AS (
  SELECT page_id, CAST(page_pos AS INTEGER) AS page_pos, symbol, interval,
    epoch_ms(TRY_CAST(json_extract_string(el, '$[0]') AS BIGINT)) AS open_time,
    CASE WHEN regexp_matches(trim(json_extract_string(el, '$[1]')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(json_extract_string(el, '$[1]')) AS DOUBLE) END AS open,
    CASE WHEN regexp_matches(trim(json_extract_string(el, '$[2]')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(json_extract_string(el, '$[2]')) AS DOUBLE) END AS high,
    CASE WHEN regexp_matches(trim(json_extract_string(el, '$[3]')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(json_extract_string(el, '$[3]')) AS DOUBLE) END AS low,
    CASE WHEN regexp_matches(trim(json_extract_string(el, '$[4]')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(json_extract_string(el, '$[4]')) AS DOUBLE) END AS close,
    CASE WHEN regexp_matches(trim(json_extract_string(el, '$[5]')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(json_extract_string(el, '$[5]')) AS DOUBLE) END AS volume,
    epoch_ms(TRY_CAST(json_extract_string(el, '$[6]') AS BIGINT)) AS close_time,
    CASE WHEN regexp_matches(trim(json_extract_string(el, '$[7]')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(json_extract_string(el, '$[7]')) AS DOUBLE) END AS quote_asset_volume,
    TRY_CAST(json_extract_string(el, '$[8]') AS BIGINT) AS num_trades,
    CASE WHEN regexp_matches(trim(json_extract_string(el, '$[9]')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(json_extract_string(el, '$[9]')) AS DOUBLE) END AS taker_buy_base,
    CASE WHEN regexp_matches(trim(json_extract_string(el, '$[10]')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(json_extract_string(el, '$[10]')) AS DOUBLE) END AS taker_buy_quote,
    json_extract_string(el, '$[11]') AS ignore, fetched_at
  FROM e)
SELECT * EXCLUDE (fetched_at) FROM d
