-- Every fact with its service, group and month names.
SELECT f.id_fato, s.nome_servico, g.nome_grupo, t.mes_ano, t.ano, t.mes, f.indicador, f.valor, f.source
FROM fato_indicador f
JOIN dim_servico s ON f.id_servico = s.id_servico
JOIN dim_grupo g ON f.id_grupo = g.id_grupo
JOIN dim_tempo t ON f.id_tempo = t.id_tempo
