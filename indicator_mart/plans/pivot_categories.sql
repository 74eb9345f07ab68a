-- Sorted groups having the flagship indicator, numbered from 1.
SELECT nome_grupo, CAST(row_number() OVER (ORDER BY nome_grupo COLLATE "binary") AS INTEGER) AS position
FROM (
  SELECT DISTINCT g.nome_grupo
  FROM fato_indicador f JOIN dim_grupo g ON f.id_grupo = g.id_grupo
  WHERE lower(f.indicador) LIKE '%resolvidas em 5 dias úteis%'
)
