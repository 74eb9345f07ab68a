-- Workbook name, stem, service and year from each raw path; nulls unless the whole name is a workbook's.
WITH p AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS source FROM raw_listing
)
SELECT path, source,
  CASE WHEN contains(source, '.') THEN regexp_extract(source, '^(.*)\.[^.]*$', 1) ELSE source END AS stem,
  CASE WHEN regexp_full_match(source, '[A-Z]+[0-9]{4}_.+\.ods') THEN regexp_extract(source, '^[A-Z]+') END AS servico,
  CASE WHEN regexp_full_match(source, '[A-Z]+[0-9]{4}_.+\.ods') THEN CAST(regexp_extract(source, '^[A-Z]+([0-9]{4})', 1) AS INTEGER) END AS ano
FROM p
