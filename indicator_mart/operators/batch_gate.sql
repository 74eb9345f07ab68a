-- All-or-nothing outcome per manifest workbook, with row counts.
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
), months AS (
  SELECT source, col_idx, label,
    CASE
      WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}') THEN CAST(try_strptime(label || '-01', '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(label, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN CAST(try_strptime(label, '%Y-%m-%d %H:%M:%S') AS DATE)
      WHEN regexp_full_match(label, '[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime('01/' || label, '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(label, '[0-9]{4}') THEN CAST(try_strptime(label || '-01-01', '%Y-%m-%d') AS DATE)
    END AS mes_ano
  FROM hn WHERE role = 'period'
), ids AS (
  SELECT source, min(CASE WHEN role = 'group' THEN col_idx END) AS g,
         min(CASE WHEN role = 'indicator' THEN col_idx END) AS v
  FROM hn GROUP BY source
), d AS (
  SELECT DISTINCT source, sheet_row, cells FROM sheet_rows WHERE sheet = 0 AND sheet_row > 8
), svc AS (
  SELECT source, servico FROM (
    SELECT source, servico, row_number() OVER (PARTITION BY source ORDER BY published_at DESC, servico) AS r
    FROM workbook_manifest) WHERE r = 1
), lr AS (
  SELECT d.source, d.sheet_row AS row_idx, p.col_idx, d.cells[ids.g + 1] AS nome_grupo,
    d.cells[ids.v + 1] AS indicador, d.cells[p.col_idx + 1] AS valor_texto, p.mes_ano
  FROM d
  JOIN ids ON ids.source = d.source AND ids.g IS NOT NULL AND ids.v IS NOT NULL
  JOIN months p ON p.source = d.source
  WHERE d.cells[p.col_idx + 1] IS NOT NULL
    AND d.cells[p.col_idx + 1] NOT IN ('', 'N/A', 'NA', '#N/A', 'NaN', 'NULL', 'None', 'nan', 'n/a', 'null')
)
, counts AS (
  SELECT source, count(*) AS long_rows,
    count(*) FILTER (WHERE mes_ano IS NOT NULL) AS prepared_rows,
    count(*) FILTER (WHERE mes_ano IS NOT NULL AND (
      nome_grupo IS NULL OR length(nome_grupo) > 100 OR indicador IS NULL OR length(indicador) > 200
      OR NOT coalesce(regexp_full_match(valor_texto, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND TRY_CAST(round(TRY_CAST(valor_texto AS DECIMAL(38, 17)), 3) AS DECIMAL(20, 3)) IS NOT NULL,
                      false))) AS violations
  FROM lr GROUP BY source
), present AS (SELECT DISTINCT source FROM sheet_rows),
labelled AS (SELECT source FROM ids WHERE g IS NOT NULL AND v IS NOT NULL)
SELECT m.source,
  CASE WHEN p.source IS NULL THEN 'missing'
       WHEN lb.source IS NULL OR coalesce(c.violations, 0) > 0 THEN 'rejected'
       WHEN coalesce(c.prepared_rows, 0) = 0 THEN 'empty'
       ELSE 'loaded' END AS status,
  coalesce(c.long_rows, 0) AS long_rows,
  CASE WHEN p.source IS NOT NULL AND lb.source IS NOT NULL AND coalesce(c.violations, 0) = 0
        AND coalesce(c.prepared_rows, 0) > 0 THEN c.prepared_rows ELSE 0 END AS loaded_rows,
  coalesce(c.violations, 0) AS violations
FROM (SELECT DISTINCT source FROM workbook_manifest) m
LEFT JOIN present p ON p.source = m.source
LEFT JOIN labelled lb ON lb.source = m.source
LEFT JOIN counts c ON c.source = m.source
