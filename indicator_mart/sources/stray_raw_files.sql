-- Raw files that are not a manifest workbook, or are empty.
SELECT path, length,
  CASE WHEN regexp_extract(path, '([^/]*)$', 1) NOT IN (SELECT source FROM workbook_manifest) THEN 'unlisted'
       ELSE 'empty' END AS reason
FROM raw_listing
WHERE regexp_extract(path, '([^/]*)$', 1) NOT IN (SELECT source FROM workbook_manifest) OR length = 0
