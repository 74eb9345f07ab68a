-- Rounded mean of all flagship change rates per month.
WITH s AS (
  SELECT f.id_fato, t.mes_ano, g.nome_grupo, f.id_servico, f.indicador, f.valor
  FROM fato_indicador f
  JOIN dim_tempo t ON f.id_tempo = t.id_tempo
  JOIN dim_grupo g ON f.id_grupo = g.id_grupo
  WHERE lower(f.indicador) LIKE '%resolvidas em 5 dias úteis%'
), r AS (
  SELECT mes_ano, nome_grupo, valor,
    lag(valor) OVER (PARTITION BY nome_grupo ORDER BY mes_ano, id_servico, indicador, valor, id_fato) AS prev
  FROM s
)
SELECT mes_ano,
  round(avg(CASE WHEN prev IS NULL OR prev = 0 THEN 0.0
                 ELSE 100.0 * (valor::DOUBLE - prev::DOUBLE) / prev::DOUBLE END), 2) + 0.0 AS taxa_variacao_media,
  count(*) AS rows
FROM r GROUP BY mes_ano
