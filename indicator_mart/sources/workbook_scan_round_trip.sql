-- The first sheet's rows as a workbook gives them back: texts up to the last filled cell.
WITH rows AS (
  SELECT DISTINCT source, sheet_row, list_transform(cells, lambda c: nullif(c, '')) AS cells
  FROM sheet_rows WHERE sheet = 0
), measured AS (
  SELECT *, list_max(list_filter(range(1, len(cells) + 1), lambda i: cells[i] IS NOT NULL)) AS filled FROM rows
)
SELECT source, sheet_row, cells[1:filled] AS cells FROM measured WHERE filled IS NOT NULL
