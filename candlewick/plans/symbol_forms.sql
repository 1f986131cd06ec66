-- Configured symbol list items with their canonical, API and file-name forms.
WITH i AS (
  SELECT settings_id, unnest(string_split(symbols, ',')) AS raw,
         unnest(range(1, len(string_split(symbols, ',')) + 1)) AS item_no
  FROM crawl_settings),
c AS (SELECT *, upper(regexp_replace(raw, '^[ \t]+|[ \t]+$', '', 'g')) AS canonical FROM i
      WHERE regexp_replace(raw, '^[ \t]+|[ \t]+$', '', 'g') <> '')
SELECT settings_id, CAST(item_no AS INTEGER) AS item_no, raw, canonical,
       replace(canonical, '/', '') AS api_symbol, replace(canonical, '/', '_') AS file_prefix,
       canonical IN (SELECT symbol FROM markets) AS listed
FROM c
