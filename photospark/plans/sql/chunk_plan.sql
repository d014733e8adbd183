-- Output chunks per catalog file: k = ceil(N / rows) chunks of ceil(N / k) rows.
WITH chunk_sizes AS (
  SELECT source, n_rows, k, CAST(ceil(n_rows / k) AS BIGINT) AS size
  FROM (SELECT source, COUNT(*) AS n_rows, CAST(ceil(COUNT(*) / 150000) AS BIGINT) AS k
        FROM catalog_objects GROUP BY source) AS c
)
SELECT source, CAST(j AS BIGINT) AS chunk,
       CAST(CASE WHEN j = k - 1 THEN n_rows - (k - 1) * size ELSE size END AS BIGINT) AS n_rows,
       regexp_replace(regexp_extract(source, '([^/]*)$', 1), '\.[^.]*$', '') || '-part' || CAST(j AS VARCHAR) || '.hdf5' AS output_name
FROM chunk_sizes, range(k) AS r(j)
