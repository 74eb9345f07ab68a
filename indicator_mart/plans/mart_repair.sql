-- Facts per workbook that a repair removes: orphans, and all but the newest fact of each cell.
WITH judged AS (
  SELECT source,
    id_servico NOT IN (SELECT id_servico FROM dim_servico) OR id_grupo NOT IN (SELECT id_grupo FROM dim_grupo)
      OR id_tempo NOT IN (SELECT id_tempo FROM dim_tempo) AS orphan,
    row_number() OVER (PARTITION BY source, id_servico, id_grupo, id_tempo, indicador ORDER BY id_fato DESC) > 1 AS earlier
  FROM fato_indicador
)
SELECT source, count(*) AS facts_before, count(*) FILTER (orphan) AS orphaned,
  count(*) FILTER (NOT orphan AND earlier) AS replaced, count(*) FILTER (NOT orphan AND NOT earlier) AS facts_after
FROM judged GROUP BY source
