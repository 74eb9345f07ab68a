-- Group names equal once trimmed and upper-cased.
WITH g AS (
  SELECT id_grupo, nome_grupo, upper(regexp_replace(nome_grupo, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS folded
  FROM dim_grupo
)
SELECT g.id_grupo, g.nome_grupo, g.folded, m.members
FROM g JOIN (SELECT folded, count(*) AS members FROM g GROUP BY folded HAVING count(*) > 1) m
  ON g.folded = m.folded
