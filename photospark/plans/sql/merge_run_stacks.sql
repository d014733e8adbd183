-- Per run and for all runs: files, rejected grids, objects, summed mode counts and stacks.
WITH grid AS (SELECT list(CAST(i AS DOUBLE) * 0.01 ORDER BY i) AS g FROM range(301) t(i)),
edges AS (
  SELECT CAST(i AS BIGINT) AS bin, CAST(i AS DOUBLE) * 0.01 AS z_low, CAST(i + 1 AS DOUBLE) * 0.01 AS z_high
  FROM range(300) t(i)
), files AS (
  SELECT source, run_id, coalesce(xvals = (SELECT g FROM grid), false) AS on_default FROM pdf_files
), est AS (
  SELECT e.* FROM pdf_estimates e JOIN files USING (source)
), objects AS (
  SELECT f.source, CAST(count(e.source) AS BIGINT) AS objects FROM files f LEFT JOIN est e USING (source) GROUP BY f.source
), moded AS (
  SELECT DISTINCT source FROM est WHERE zmode IS NOT NULL
), hits AS (
  SELECT e.source, b.bin FROM est e JOIN edges b
    ON e.zmode >= b.z_low AND (e.zmode < b.z_high OR (b.bin = 299 AND e.zmode <= b.z_high))
  WHERE NOT isnan(e.zmode)
), counts AS (
  SELECT m.source, b.bin, CAST((SELECT count(*) FROM hits h WHERE h.source = m.source AND h.bin = b.bin) AS BIGINT) AS c
  FROM moded m, edges b
), modes AS (
  SELECT source, list(c ORDER BY bin) AS mode_counts FROM counts GROUP BY source
), elems AS (
  SELECT e.source, u.pos, CASE WHEN isnan(u.v) THEN 0 ELSE u.v END AS v
  FROM est e, LATERAL (SELECT unnest(e.yvals) AS v, generate_subscripts(e.yvals, 1) AS pos) u
  WHERE e.yvals IS NOT NULL
), stacks AS (
  SELECT source, list(s ORDER BY pos) AS stack FROM (SELECT source, pos, sum(v) AS s FROM elems GROUP BY source, pos) GROUP BY source
), npdfs AS (
  SELECT source, CAST(count(*) AS BIGINT) AS n_pdfs FROM est WHERE yvals IS NOT NULL GROUP BY source
), parts AS (
  SELECT f.source, f.run_id, f.on_default, o.objects, m.mode_counts, coalesce(n.n_pdfs, 0) AS n_pdfs, s.stack
  FROM files f JOIN objects o USING (source) LEFT JOIN modes m USING (source)
  LEFT JOIN npdfs n USING (source) LEFT JOIN stacks s USING (source)
)
SELECT p.run_id,
       CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE n_pdfs > 0 AND NOT on_default) AS BIGINT) AS rejected,
       CAST(coalesce(sum(objects), 0) AS BIGINT) AS objects,
       (SELECT list(c ORDER BY bin) FROM (
          SELECT u.bin, CAST(sum(u.c) AS BIGINT) AS c FROM parts q,
            LATERAL (SELECT unnest(q.mode_counts) AS c, generate_subscripts(q.mode_counts, 1) - 1 AS bin) u
          WHERE q.mode_counts IS NOT NULL AND q.run_id = p.run_id
          GROUP BY u.bin)) AS mode_counts,
       CAST(coalesce(sum(n_pdfs) FILTER (WHERE on_default), 0) AS BIGINT) AS n_pdfs,
       (SELECT list(s ORDER BY pos) FROM (
          SELECT u.pos, sum(u.v) AS s FROM parts q,
            LATERAL (SELECT unnest(q.stack) AS v, generate_subscripts(q.stack, 1) AS pos) u
          WHERE q.stack IS NOT NULL AND q.on_default AND q.run_id = p.run_id
          GROUP BY u.pos)) AS stack
FROM parts p GROUP BY p.run_id
UNION ALL
SELECT NULL,
       CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE n_pdfs > 0 AND NOT on_default) AS BIGINT) AS rejected,
       CAST(coalesce(sum(objects), 0) AS BIGINT) AS objects,
       (SELECT list(c ORDER BY bin) FROM (
          SELECT u.bin, CAST(sum(u.c) AS BIGINT) AS c FROM parts q,
            LATERAL (SELECT unnest(q.mode_counts) AS c, generate_subscripts(q.mode_counts, 1) - 1 AS bin) u
          WHERE q.mode_counts IS NOT NULL 
          GROUP BY u.bin)) AS mode_counts,
       CAST(coalesce(sum(n_pdfs) FILTER (WHERE on_default), 0) AS BIGINT) AS n_pdfs,
       (SELECT list(s ORDER BY pos) FROM (
          SELECT u.pos, sum(u.v) AS s FROM parts q,
            LATERAL (SELECT unnest(q.stack) AS v, generate_subscripts(q.stack, 1) AS pos) u
          WHERE q.stack IS NOT NULL AND q.on_default 
          GROUP BY u.pos)) AS stack
FROM parts p 
