-- The survey stack of default-grid files as a one-row ensemble.
WITH stacks AS (
WITH grid AS (SELECT list(CAST(i AS DOUBLE) * 0.01 ORDER BY i) AS g FROM range(301) t(i)),
elems AS (
  SELECT e.source, u.pos, CASE WHEN isnan(u.v) THEN 0 ELSE u.v END AS v
  FROM pdf_estimates e JOIN pdf_files f USING (source),
       LATERAL (SELECT unnest(e.yvals) AS v, generate_subscripts(e.yvals, 1) AS pos) u
  WHERE e.yvals IS NOT NULL
), sums AS (
  SELECT source, pos, sum(v) AS s FROM elems GROUP BY source, pos
), per_file AS (
  SELECT s.source, n.n_pdfs, CAST(coalesce(len(f.xvals), 301) AS BIGINT) AS grid_points,
         coalesce(f.xvals = (SELECT g FROM grid), false) AS on_default_grid, s.stack
  FROM (SELECT source, list(s ORDER BY pos) AS stack FROM sums GROUP BY source) s
  JOIN (SELECT e.source, CAST(count(*) AS BIGINT) AS n_pdfs FROM pdf_estimates e JOIN pdf_files USING (source)
        WHERE e.yvals IS NOT NULL GROUP BY e.source) n USING (source)
  JOIN pdf_files f USING (source)
), tot AS (
  SELECT pos, sum(v) AS s FROM (
    SELECT p.source, u.pos, u.v FROM per_file p,
      LATERAL (SELECT unnest(p.stack) AS v, generate_subscripts(p.stack, 1) AS pos) u
    WHERE p.on_default_grid)
  GROUP BY pos
)
SELECT * FROM per_file
UNION ALL
SELECT NULL, CAST(coalesce((SELECT sum(n_pdfs) FROM per_file WHERE on_default_grid), 0) AS BIGINT),
       CAST(301 AS BIGINT), true, (SELECT list(s ORDER BY pos) FROM tot)
)
SELECT (SELECT list(CAST(i AS DOUBLE) * 0.01 ORDER BY i) FROM range(301) t(i)) AS xvals, stack AS yvals,
       'interp' AS pdf_name, CAST(0 AS BIGINT) AS pdf_version, n_pdfs
FROM stacks WHERE source IS NULL
