-- One row per non-missing cell of a period column of every labelled workbook.
WITH h AS (
  SELECT DISTINCT source, cells FROM sheet_rows WHERE sheet = 0 AND sheet_row = 8
), c AS (
  SELECT source, CAST(i - 1 AS INTEGER) AS col_idx, cells[i] AS raw
  FROM (SELECT source, cells, generate_subscripts(cells, 1) AS i FROM h)
), l AS (
  SELECT source, col_idx,
    coalesce(regexp_replace(raw, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'Unnamed: ' || CAST(col_idx AS VARCHAR)) AS label
  FROM c
), hn AS (
  SELECT source, col_idx, label,
    CASE WHEN row_number() OVER (PARTITION BY source, label ORDER BY col_idx) > 1 THEN 'duplicate'
         WHEN label = 'GRUPO ECONÔMICO' THEN 'group'
         WHEN label = 'VARIÁVEL' THEN 'indicator'
         ELSE 'period' END AS role
  FROM l
), ids AS (
  SELECT source, min(CASE WHEN role = 'group' THEN col_idx END) AS g,
         min(CASE WHEN role = 'indicator' THEN col_idx END) AS v
  FROM hn GROUP BY source
), d AS (
  SELECT DISTINCT source, sheet_row, cells FROM sheet_rows WHERE sheet = 0 AND sheet_row > 8
)
SELECT d.source, d.sheet_row AS row_idx, p.col_idx, d.cells[ids.g + 1] AS grupo,
  d.cells[ids.v + 1] AS variavel, p.label AS ano_mes, d.cells[p.col_idx + 1] AS valor
FROM d
JOIN ids ON ids.source = d.source AND ids.g IS NOT NULL AND ids.v IS NOT NULL
JOIN hn p ON p.source = d.source AND p.role = 'period'
WHERE d.cells[p.col_idx + 1] IS NOT NULL
  AND d.cells[p.col_idx + 1] NOT IN ('', 'N/A', 'NA', '#N/A', 'NaN', 'NULL', 'None', 'nan', 'n/a', 'null')
