-- Accept or reject each top-level landed CSV file by its header's required columns.
WITH l AS (
  SELECT dir, file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
              ELSE line END AS line
  FROM csv_lines WHERE file_name NOT LIKE '%/%' AND file_name LIKE '%.csv'),
f AS (SELECT dir, file_name, max(CASE WHEN line_no = 1 THEN line END) AS header,
             CAST(sum(CASE WHEN line_no > 1 THEN 1 ELSE 0 END) AS BIGINT) AS data_lines
      FROM l GROUP BY ALL),
n AS (SELECT *, list_transform(string_split(coalesce(header, ''), ','),
                               lambda x: CASE WHEN trim(x) = 'open_time' THEN 'timestamp' ELSE trim(x) END) AS names
      FROM f),
m AS (SELECT *, list_filter(['timestamp', 'open', 'high', 'low', 'close', 'volume'],
                            lambda r: NOT list_contains(names, r)) AS missing FROM n)
SELECT dir, file_name, len(missing) = 0 AS accepted, missing, data_lines FROM m
