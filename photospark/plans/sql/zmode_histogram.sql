-- Stored modes per bin of the 301-point default grid, per file and overall.
WITH edges AS (
  SELECT CAST(i AS BIGINT) AS bin, CAST(i AS DOUBLE) * 0.01 AS z_low, CAST(i + 1 AS DOUBLE) * 0.01 AS z_high
  FROM range(300) t(i)
), files AS (
  SELECT DISTINCT e.source FROM pdf_estimates e JOIN pdf_files f USING (source) WHERE e.zmode IS NOT NULL
), hits AS (
  SELECT e.source, b.bin FROM pdf_estimates e JOIN edges b
    ON e.zmode >= b.z_low AND (e.zmode < b.z_high OR (b.bin = 299 AND e.zmode <= b.z_high))
  WHERE NOT isnan(e.zmode)
), per_file AS (
  SELECT f.source, b.bin, b.z_low, b.z_high,
         CAST((SELECT count(*) FROM hits h WHERE h.source = f.source AND h.bin = b.bin) AS BIGINT) AS count
  FROM files f, edges b
)
SELECT * FROM per_file
UNION ALL
SELECT NULL, bin, z_low, z_high, CAST(coalesce(sum(count), 0) AS BIGINT) FROM (
  SELECT b.bin, b.z_low, b.z_high, p.count FROM edges b LEFT JOIN per_file p USING (bin)
) GROUP BY bin, z_low, z_high
