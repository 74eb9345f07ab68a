-- Every integrity check of the mart as a count of violating rows.
WITH dup AS (
  SELECT 'dup_id_servico' AS check_name, coalesce(sum(n), 0) AS violations FROM (SELECT count(*) n FROM dim_servico WHERE id_servico IS NOT NULL GROUP BY id_servico HAVING count(*) > 1)
  UNION ALL SELECT 'dup_nome_servico', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_servico WHERE nome_servico IS NOT NULL GROUP BY nome_servico HAVING count(*) > 1)
  UNION ALL SELECT 'dup_id_grupo', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_grupo WHERE id_grupo IS NOT NULL GROUP BY id_grupo HAVING count(*) > 1)
  UNION ALL SELECT 'dup_nome_grupo', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_grupo WHERE nome_grupo IS NOT NULL GROUP BY nome_grupo HAVING count(*) > 1)
  UNION ALL SELECT 'dup_id_tempo', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_tempo WHERE id_tempo IS NOT NULL GROUP BY id_tempo HAVING count(*) > 1)
  UNION ALL SELECT 'dup_mes_ano', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM dim_tempo WHERE mes_ano IS NOT NULL GROUP BY mes_ano HAVING count(*) > 1)
  UNION ALL SELECT 'dup_id_fato', coalesce(sum(n), 0) FROM (SELECT count(*) n FROM fato_indicador WHERE id_fato IS NOT NULL GROUP BY id_fato HAVING count(*) > 1)
)
SELECT check_name, CAST(violations AS BIGINT) AS violations FROM dup
UNION ALL SELECT 'orphan_servico', count(*) FROM fato_indicador f WHERE NOT EXISTS (SELECT 1 FROM dim_servico d WHERE d.id_servico = f.id_servico)
UNION ALL SELECT 'orphan_grupo', count(*) FROM fato_indicador f WHERE NOT EXISTS (SELECT 1 FROM dim_grupo d WHERE d.id_grupo = f.id_grupo)
UNION ALL SELECT 'orphan_tempo', count(*) FROM fato_indicador f WHERE NOT EXISTS (SELECT 1 FROM dim_tempo d WHERE d.id_tempo = f.id_tempo)
UNION ALL SELECT 'long_nome_grupo', count(*) FROM dim_grupo WHERE length(nome_grupo) > 100
UNION ALL SELECT 'long_indicador', count(*) FROM fato_indicador WHERE length(indicador) > 200
UNION ALL SELECT 'tempo_not_first_day', count(*) FROM dim_tempo
  WHERE day(mes_ano) <> 1 OR year(mes_ano) <> ano OR month(mes_ano) <> mes
