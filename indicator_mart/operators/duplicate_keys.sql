-- Key values that occur on two or more rows.
SELECT 'dim_servico' AS table_name, 'id_servico' AS key_column, CAST(id_servico AS VARCHAR) AS key_value, count(*) AS occurrences FROM dim_servico WHERE id_servico IS NOT NULL GROUP BY id_servico HAVING count(*) > 1
UNION ALL SELECT 'dim_servico', 'nome_servico', nome_servico, count(*) FROM dim_servico WHERE nome_servico IS NOT NULL GROUP BY nome_servico HAVING count(*) > 1
UNION ALL SELECT 'dim_grupo', 'id_grupo', CAST(id_grupo AS VARCHAR), count(*) FROM dim_grupo WHERE id_grupo IS NOT NULL GROUP BY id_grupo HAVING count(*) > 1
UNION ALL SELECT 'dim_grupo', 'nome_grupo', nome_grupo, count(*) FROM dim_grupo WHERE nome_grupo IS NOT NULL GROUP BY nome_grupo HAVING count(*) > 1
UNION ALL SELECT 'dim_tempo', 'id_tempo', CAST(id_tempo AS VARCHAR), count(*) FROM dim_tempo WHERE id_tempo IS NOT NULL GROUP BY id_tempo HAVING count(*) > 1
UNION ALL SELECT 'dim_tempo', 'mes_ano', strftime(mes_ano, '%Y-%m-%d'), count(*) FROM dim_tempo WHERE mes_ano IS NOT NULL GROUP BY mes_ano HAVING count(*) > 1
UNION ALL SELECT 'fato_indicador', 'id_fato', CAST(id_fato AS VARCHAR), count(*) FROM fato_indicador WHERE id_fato IS NOT NULL GROUP BY id_fato HAVING count(*) > 1
