-- Change of each flagship row against the previous row of its group.
WITH s AS (
  SELECT f.id_fato, t.mes_ano, g.nome_grupo, f.id_servico, f.indicador, f.valor
  FROM fato_indicador f
  JOIN dim_tempo t ON f.id_tempo = t.id_tempo
  JOIN dim_grupo g ON f.id_grupo = g.id_grupo
  WHERE lower(f.indicador) LIKE '%resolvidas em 5 dias úteis%'
), o AS (
  SELECT *,
    row_number() OVER w AS seq,
    lag(valor) OVER w AS prev_valor
  FROM s
  WINDOW w AS (PARTITION BY nome_grupo ORDER BY mes_ano, id_servico, indicador, valor, id_fato)
)
SELECT id_fato, nome_grupo, mes_ano, seq, valor, prev_valor,
  CASE WHEN prev_valor IS NULL OR prev_valor = 0 THEN 0.0
       ELSE 100.0 * (valor::DOUBLE - prev_valor::DOUBLE) / prev_valor::DOUBLE END AS rate
FROM o
