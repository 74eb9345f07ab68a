-- What is irregular in each workbook's header.
WITH h AS (
  SELECT DISTINCT source, cells FROM sheet_rows WHERE sheet = 0 AND sheet_row = 8
), c AS (
  SELECT source, CAST(i - 1 AS INTEGER) AS col_idx, cells[i] AS raw
  FROM (SELECT source, cells, generate_subscripts(cells, 1) AS i FROM h)
), l AS (
  SELECT source, col_idx, raw,
    coalesce(regexp_replace(raw, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'Unnamed: ' || CAST(col_idx AS VARCHAR)) AS label
  FROM c
), hn AS (
  SELECT source, col_idx, raw, label,
    CASE WHEN row_number() OVER (PARTITION BY source, label ORDER BY col_idx) > 1 THEN 'duplicate'
         WHEN label = 'GRUPO ECONÔMICO' THEN 'group'
         WHEN label = 'VARIÁVEL' THEN 'indicator'
         ELSE 'period' END AS role
  FROM l
), per AS (
  SELECT source,
    CAST(count(*) FILTER (WHERE raw IS NOT NULL AND raw <> regexp_replace(raw, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS INTEGER) AS padded,
    CAST(count(*) FILTER (WHERE raw IS NULL) AS INTEGER) AS unnamed,
    CAST(count(*) FILTER (WHERE role = 'period' AND NOT (
      (regexp_full_match(label, '[0-9]{4}-[0-9]{2}') AND try_strptime(label || '-01', '%Y-%m-%d') IS NOT NULL)
      OR (regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(label, '%Y-%m-%d') IS NOT NULL)
      OR (regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(label, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
      OR (regexp_full_match(label, '[0-9]{2}/[0-9]{4}') AND try_strptime('01/' || label, '%d/%m/%Y') IS NOT NULL)
      OR (regexp_full_match(label, '[0-9]{4}') AND try_strptime(label || '-01-01', '%Y-%m-%d') IS NOT NULL))) AS INTEGER) AS non_month,
    CAST(count(*) FILTER (WHERE role = 'duplicate') AS INTEGER) AS repeated,
    bool_or(label = 'GRUPO ECONÔMICO') AS has_group,
    bool_or(label = 'VARIÁVEL') AS has_indicator
  FROM hn GROUP BY source
)
SELECT s.source, s.source NOT IN (SELECT source FROM h) AS missing_header, coalesce(p.padded, 0) AS padded,
  coalesce(p.unnamed, 0) AS unnamed, coalesce(p.non_month, 0) AS non_month, coalesce(p.repeated, 0) AS repeated,
  coalesce(p.has_group, false) AS has_group, coalesce(p.has_indicator, false) AS has_indicator
FROM (SELECT DISTINCT source FROM sheet_rows) s LEFT JOIN per p ON p.source = s.source
