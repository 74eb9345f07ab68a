-- Facts of the flagship indicator with their month and group name.
SELECT f.id_fato, t.mes_ano, g.nome_grupo, f.id_servico, f.indicador, f.valor
FROM fato_indicador f
JOIN dim_tempo t ON f.id_tempo = t.id_tempo
JOIN dim_grupo g ON f.id_grupo = g.id_grupo
WHERE lower(f.indicador) LIKE '%resolvidas em 5 dias úteis%'
