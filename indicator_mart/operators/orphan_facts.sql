-- Facts whose service, group or month key has no dimension member.
SELECT id_fato, 'id_servico' AS missing, id_servico AS missing_value, source FROM fato_indicador f
WHERE id_servico IS NULL OR NOT EXISTS (SELECT 1 FROM dim_servico d WHERE d.id_servico = f.id_servico)
UNION ALL
SELECT id_fato, 'id_grupo', id_grupo, source FROM fato_indicador f
WHERE id_grupo IS NULL OR NOT EXISTS (SELECT 1 FROM dim_grupo d WHERE d.id_grupo = f.id_grupo)
UNION ALL
SELECT id_fato, 'id_tempo', id_tempo, source FROM fato_indicador f
WHERE id_tempo IS NULL OR NOT EXISTS (SELECT 1 FROM dim_tempo d WHERE d.id_tempo = f.id_tempo)
