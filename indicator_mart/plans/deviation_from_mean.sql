-- Each group's last rate of the month minus the month's unrounded mean rate.
WITH s AS (
  SELECT f.id_fato, t.mes_ano, g.nome_grupo, f.id_servico, f.indicador, f.valor
  FROM fato_indicador f
  JOIN dim_tempo t ON f.id_tempo = t.id_tempo
  JOIN dim_grupo g ON f.id_grupo = g.id_grupo
  WHERE lower(f.indicador) LIKE '%resolvidas em 5 dias úteis%'
), r AS (
  SELECT mes_ano, nome_grupo,
    row_number() OVER w AS seq,
    CASE WHEN lag(valor) OVER w IS NULL OR lag(valor) OVER w = 0 THEN 0.0
         ELSE 100.0 * (valor::DOUBLE - (lag(valor) OVER w)::DOUBLE) / (lag(valor) OVER w)::DOUBLE END AS rate
  FROM s
  WINDOW w AS (PARTITION BY nome_grupo ORDER BY mes_ano, id_servico, indicador, valor, id_fato)
), m AS (SELECT mes_ano, avg(rate) AS mean FROM r GROUP BY mes_ano),
last AS (SELECT mes_ano, nome_grupo, arg_max(rate, seq) AS rate FROM r GROUP BY mes_ano, nome_grupo)
SELECT l.mes_ano, l.nome_grupo, round(l.rate - m.mean, 2) + 0.0 AS deviation
FROM last l JOIN m ON l.mes_ano = m.mes_ano
ORDER BY l.mes_ano, l.nome_grupo COLLATE "binary"
