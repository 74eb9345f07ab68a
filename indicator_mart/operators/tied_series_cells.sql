-- Flagship (group, month) cells with more than one fact.
SELECT g.nome_grupo, t.mes_ano, count(*) AS facts,
  count(DISTINCT f.id_servico) AS services, count(DISTINCT f.indicador) AS indicators
FROM fato_indicador f
JOIN dim_tempo t ON f.id_tempo = t.id_tempo
JOIN dim_grupo g ON f.id_grupo = g.id_grupo
WHERE lower(f.indicador) LIKE '%resolvidas em 5 dias úteis%'
GROUP BY g.nome_grupo, t.mes_ano
HAVING count(*) > 1
