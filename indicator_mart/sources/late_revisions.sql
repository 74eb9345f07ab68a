-- Manifest workbooks already holding facts, with how many days late they were published.
WITH latest AS (
  SELECT source, ano, published_at FROM (
    SELECT source, ano, published_at,
      row_number() OVER (PARTITION BY source ORDER BY published_at DESC, ano) AS r
    FROM workbook_manifest) WHERE r = 1
), old AS (SELECT source, count(*) AS old_facts FROM fato_indicador GROUP BY source)
SELECT l.source, l.ano, l.published_at,
  CAST(floor(epoch_us(l.published_at - make_timestamp(l.ano + 1, 1, 1, 0, 0, 0)) / 86400000000.0) AS INTEGER) AS days_late,
  o.old_facts
FROM latest l JOIN old o ON l.source = o.source
