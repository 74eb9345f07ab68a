-- Per manifest workbook: cached when the raw folder holds a file of that exact name.
WITH latest AS (
  SELECT source, url FROM (
    SELECT source, url, row_number() OVER (PARTITION BY source ORDER BY published_at DESC, url) AS r
    FROM workbook_manifest) WHERE r = 1
), files AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS source, max(length) AS cached_length
  FROM raw_listing GROUP BY 1
)
SELECT l.source, l.url, CASE WHEN f.cached_length IS NULL THEN 'fetch' ELSE 'cached' END AS status,
  f.cached_length
FROM latest l LEFT JOIN files f ON l.source = f.source
