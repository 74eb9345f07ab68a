-- Runs of consecutive months in which a group's mean value lies below its service's average.
WITH v AS (
  SELECT s.nome_servico, g.nome_grupo, date_trunc('month', t.mes_ano)::DATE AS m, CAST(sum(f.valor) AS DOUBLE) / count(*) AS value
  FROM fato_indicador f JOIN dim_servico s USING (id_servico) JOIN dim_grupo g USING (id_grupo) JOIN dim_tempo t USING (id_tempo)
  WHERE f.indicador ILIKE '%resolvidas em 5 dias úteis%' AND t.mes_ano IS NOT NULL
  GROUP BY ALL
), gaps AS (
  SELECT *, value - avg(value) OVER (PARTITION BY nome_servico, m) AS gap FROM v
), runs AS (
  SELECT *, year(m) * 12 + month(m) - row_number() OVER (PARTITION BY nome_servico, nome_grupo ORDER BY m) AS run
  FROM gaps WHERE gap < -1e-9
)
SELECT nome_servico, nome_grupo, min(m) AS first_month, max(m) AS last_month, count(*) AS months, avg(gap) AS mean_gap
FROM runs GROUP BY nome_servico, nome_grupo, run
