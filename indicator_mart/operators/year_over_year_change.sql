-- Monthly mean value per service, group and indicator against the same month a year earlier.
WITH cells AS (
  SELECT s.nome_servico, g.nome_grupo, f.indicador, t.mes_ano, avg(f.valor::DOUBLE) AS value
  FROM fato_indicador f
  JOIN dim_tempo t ON f.id_tempo = t.id_tempo
  JOIN dim_grupo g ON f.id_grupo = g.id_grupo
  JOIN dim_servico s ON f.id_servico = s.id_servico
  GROUP BY 1, 2, 3, 4
)
SELECT c.nome_servico, c.nome_grupo, c.indicador, c.mes_ano, c.value, e.value AS earlier,
  CASE WHEN e.value <> 0 THEN 100.0 * (c.value - e.value) / e.value END AS change
FROM cells c JOIN cells e
  ON c.nome_servico = e.nome_servico AND c.nome_grupo = e.nome_grupo AND c.indicador = e.indicador
 AND e.mes_ano = CAST(c.mes_ano - INTERVAL 12 MONTH AS DATE)
