-- Header cells of every workbook (first sheet, row 8): trimmed label and role.
WITH h AS (
  SELECT DISTINCT source, cells FROM sheet_rows WHERE sheet = 0 AND sheet_row = 8
), c AS (
  SELECT source, CAST(i - 1 AS INTEGER) AS col_idx, cells[i] AS raw
  FROM (SELECT source, cells, generate_subscripts(cells, 1) AS i FROM h)
), l AS (
  SELECT source, col_idx,
    coalesce(regexp_replace(raw, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'Unnamed: ' || CAST(col_idx AS VARCHAR)) AS label
  FROM c
)
SELECT source, col_idx, label,
  CASE WHEN row_number() OVER (PARTITION BY source, label ORDER BY col_idx) > 1 THEN 'duplicate'
       WHEN label = 'GRUPO ECONÔMICO' THEN 'group'
       WHEN label = 'VARIÁVEL' THEN 'indicator'
       ELSE 'period' END AS role
FROM l
