-- Facts, distinct groups, mean and largest value per service, indicator and month.
SELECT s.nome_servico, f.indicador, t.mes_ano, count(*) AS facts,
  count(DISTINCT f.id_grupo) AS groups, avg(f.valor::DOUBLE) AS avg_valor, max(f.valor) AS max_valor
FROM fato_indicador f
JOIN dim_tempo t ON f.id_tempo = t.id_tempo
JOIN dim_servico s ON f.id_servico = s.id_servico
GROUP BY s.nome_servico, f.indicador, t.mes_ano
