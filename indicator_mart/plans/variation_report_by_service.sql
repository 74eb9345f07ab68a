-- Per service: the month's mean change rate and each group's deviation from it.
WITH s AS (
  SELECT f.id_fato, sv.nome_servico, t.mes_ano, g.nome_grupo, f.indicador, f.valor
  FROM fato_indicador f
  JOIN dim_tempo t ON f.id_tempo = t.id_tempo
  JOIN dim_grupo g ON f.id_grupo = g.id_grupo
  JOIN dim_servico sv ON f.id_servico = sv.id_servico
  WHERE lower(f.indicador) LIKE '%resolvidas em 5 dias úteis%'
), r AS (
  SELECT nome_servico, mes_ano, nome_grupo, row_number() OVER w AS seq,
    CASE WHEN lag(valor) OVER w IS NULL OR lag(valor) OVER w = 0 THEN 0.0
         ELSE 100.0 * (valor::DOUBLE - (lag(valor) OVER w)::DOUBLE) / (lag(valor) OVER w)::DOUBLE END AS rate
  FROM s
  WINDOW w AS (PARTITION BY nome_servico, nome_grupo ORDER BY mes_ano, indicador, valor, id_fato)
), m AS (SELECT nome_servico, mes_ano, avg(rate) AS mean FROM r GROUP BY 1, 2),
last AS (SELECT nome_servico, mes_ano, nome_grupo, arg_max(rate, seq) AS rate FROM r GROUP BY 1, 2, 3)
SELECT l.nome_servico, l.mes_ano, l.nome_grupo, round(m.mean, 2) + 0.0 AS mean_rate,
  round(l.rate - m.mean, 2) + 0.0 AS deviation
FROM last l JOIN m ON l.nome_servico = m.nome_servico AND l.mes_ano = m.mes_ano
