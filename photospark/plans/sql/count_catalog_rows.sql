-- Rows per catalog file and in total.
SELECT source, COUNT(*) AS rows FROM catalog_objects GROUP BY ROLLUP (source)
