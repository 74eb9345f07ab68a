-- Fact contents stored on two or more facts.
SELECT source, id_servico, id_grupo, id_tempo, indicador, valor,
  count(*) AS copies, min(id_fato) AS first_id, max(id_fato) AS last_id
FROM fato_indicador
GROUP BY source, id_servico, id_grupo, id_tempo, indicador, valor
HAVING count(*) > 1
