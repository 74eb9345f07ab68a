-- The variation analysis for every indicator text at once.
WITH s AS (
  SELECT f.id_fato, f.indicador, t.mes_ano, g.nome_grupo, f.id_servico, f.valor
  FROM fato_indicador f
  JOIN dim_tempo t ON f.id_tempo = t.id_tempo
  JOIN dim_grupo g ON f.id_grupo = g.id_grupo
), r AS (
  SELECT indicador, mes_ano, nome_grupo, row_number() OVER w AS seq,
    CASE WHEN lag(valor) OVER w IS NULL OR lag(valor) OVER w = 0 THEN 0.0
         ELSE 100.0 * (valor::DOUBLE - (lag(valor) OVER w)::DOUBLE) / (lag(valor) OVER w)::DOUBLE END AS rate
  FROM s
  WINDOW w AS (PARTITION BY indicador, nome_grupo ORDER BY mes_ano, id_servico, valor, id_fato)
), m AS (SELECT indicador, mes_ano, avg(rate) AS mean FROM r GROUP BY 1, 2),
last AS (SELECT indicador, mes_ano, nome_grupo, arg_max(rate, seq) AS rate FROM r GROUP BY 1, 2, 3)
SELECT l.indicador, l.mes_ano, l.nome_grupo, round(m.mean, 2) + 0.0 AS mean_rate,
  round(l.rate - m.mean, 2) + 0.0 AS deviation
FROM last l JOIN m ON l.indicador = m.indicador AND l.mes_ano = m.mes_ano
