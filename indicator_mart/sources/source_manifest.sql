-- Distinct services by distinct years, with workbook name and address.
SELECT s.servico, y.ano, s.servico || CAST(y.ano AS VARCHAR) || '.ods' AS source,
  'https://dados.example.org/indicadores/' || s.servico || CAST(y.ano AS VARCHAR) || '.ods' AS url
FROM (SELECT DISTINCT servico FROM workbook_manifest) s
CROSS JOIN (SELECT DISTINCT ano FROM workbook_manifest) y
