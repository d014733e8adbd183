-- Area, mean redshift and peak of the survey stack on the default grid.
WITH grid AS (SELECT list(CAST(i AS DOUBLE) * 0.01 ORDER BY i) AS g FROM range(301) t(i)),
sums AS (
  SELECT u.pos, sum(CASE WHEN isnan(u.v) THEN 0 ELSE u.v END) AS s
  FROM pdf_estimates e JOIN pdf_files f USING (source),
       LATERAL (SELECT unnest(e.yvals) AS v, generate_subscripts(e.yvals, 1) AS pos) u
  WHERE e.yvals IS NOT NULL AND f.xvals = (SELECT g FROM grid)
  GROUP BY u.pos
), pts AS (
  SELECT s.pos, (SELECT g FROM grid)[s.pos] AS z, s.s FROM sums s
), trap AS (
  SELECT sum((b.z - a.z) * (a.s + b.s) / 2) AS area,
         sum((b.z - a.z) * (a.z * a.s + b.z * b.s) / 2) AS zarea
  FROM pts a JOIN pts b ON b.pos = a.pos + 1
), n AS (
  SELECT CAST(count(*) AS BIGINT) AS n_pdfs FROM pdf_estimates e JOIN pdf_files f USING (source)
  WHERE e.yvals IS NOT NULL AND f.xvals = (SELECT g FROM grid)
)
SELECT n.n_pdfs,
       CASE WHEN n.n_pdfs > 0 THEN t.area END AS area,
       CASE WHEN n.n_pdfs > 0 THEN round_even(t.zarea / t.area * 100, 0) / 100 END AS z_mean,
       CASE WHEN n.n_pdfs > 0 THEN round_even((SELECT max(s) FROM pts) * 100, 0) / 100 END AS peak,
       CASE WHEN n.n_pdfs > 0 THEN round_even((SELECT min(z) FROM pts WHERE s = (SELECT max(s) FROM pts)) * 100, 0) / 100 END AS z_peak,
       CASE WHEN n.n_pdfs > 0 THEN round_even((SELECT max(s) FROM pts) / t.area * 100, 0) / 100 END AS unit_peak
FROM n, trap t
