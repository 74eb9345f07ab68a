-- Months with values, first and last month, gaps and facts per group and indicator.
SELECT g.nome_grupo, f.indicador,
  count(DISTINCT t.mes_ano) AS months, min(t.mes_ano) AS first_month, max(t.mes_ano) AS last_month,
  (year(max(t.mes_ano)) * 12 + month(max(t.mes_ano)) - year(min(t.mes_ano)) * 12 - month(min(t.mes_ano)) + 1
   - count(DISTINCT t.mes_ano)) AS gaps,
  count(*) AS facts
FROM fato_indicador f
JOIN dim_tempo t ON f.id_tempo = t.id_tempo
JOIN dim_grupo g ON f.id_grupo = g.id_grupo
GROUP BY g.nome_grupo, f.indicador
