-- Objects per output file (0 without rows) and in total.
SELECT f.source, CAST(count(e.source) AS BIGINT) AS objects
FROM pdf_files f LEFT JOIN pdf_estimates e USING (source) GROUP BY f.source
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT) FROM pdf_estimates
