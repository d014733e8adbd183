-- Rows per sample file and in total.
SELECT source, COUNT(*) AS rows FROM spec_sample GROUP BY ROLLUP (source)
