-- Every distinct period label of the headers, parsed into a month or left null.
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
)
SELECT DISTINCT label, mes_ano, year(mes_ano) AS ano, month(mes_ano) AS mes FROM months
