-- Problem counts per estimator output file.
WITH g AS (
  SELECT source, pdf_name, coalesce(xvals, (SELECT list(CAST(i AS DOUBLE) * 0.01 ORDER BY i) FROM range(301) t(i))) AS x
  FROM pdf_files
), r AS (
  SELECT g.source, g.pdf_name, g.x, e.yvals, e.zmode, e.loc, e.scale,
         CASE WHEN e.yvals IS NOT NULL AND len(e.yvals) = len(g.x) AND len(e.yvals) >= 2 THEN
           list_sum(list_transform(range(1, len(e.yvals)), lambda i: (g.x[i + 1] - g.x[i]) * (e.yvals[i + 1] + e.yvals[i]) / 2))
         END AS area,
         e.yvals IS NOT NULL AND list_bool_or(list_transform(e.yvals, lambda v: NOT isfinite(v))) AS nonfin
  FROM g JOIN pdf_estimates e USING (source)
), c AS (
  SELECT source, count(*) AS n_rows,
         count(*) FILTER (WHERE yvals IS NOT NULL AND len(yvals) <> len(x)) AS wrong_length,
         count(*) FILTER (WHERE nonfin) AS non_finite,
         count(*) FILTER (WHERE yvals IS NOT NULL AND list_bool_or(list_transform(yvals, lambda v: v < 0))) AS negative,
         count(*) FILTER (WHERE yvals IS NOT NULL AND NOT nonfin AND len(yvals) = len(x) AND abs(area - 1) > 0.01) AS not_unit,
         count(*) FILTER (WHERE pdf_name = 'norm' AND (loc IS NULL OR NOT isfinite(loc) OR scale IS NULL OR isnan(scale) OR scale <= 0)) AS bad_gaussian,
         count(*) FILTER (WHERE yvals IS NULL AND zmode IS NULL AND loc IS NULL) AS empty
  FROM r GROUP BY source
)
SELECT f.source, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(wrong_length, 0) AS BIGINT) AS wrong_length,
       CAST(coalesce(non_finite, 0) AS BIGINT) AS non_finite, CAST(coalesce(negative, 0) AS BIGINT) AS negative,
       CAST(coalesce(not_unit, 0) AS BIGINT) AS not_unit, CAST(coalesce(bad_gaussian, 0) AS BIGINT) AS bad_gaussian,
       CAST(coalesce(empty, 0) AS BIGINT) AS empty,
       coalesce(wrong_length, 0) + coalesce(non_finite, 0) + coalesce(negative, 0) + coalesce(not_unit, 0)
         + coalesce(bad_gaussian, 0) + coalesce(empty, 0) = 0 AND coalesce(n_rows, 0) > 0 AS ok
FROM pdf_files f LEFT JOIN c USING (source)
