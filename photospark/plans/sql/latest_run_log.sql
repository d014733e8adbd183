-- Per run folder, the batch log with the largest job number.
WITH b AS (
  SELECT regexp_extract(log_file, '^runs/([^/]+)/slurm-(\d+)\.out$', 1) AS run_id, log_file,
         CAST(regexp_extract(log_file, '^runs/([^/]+)/slurm-(\d+)\.out$', 2) AS BIGINT) AS job,
         count(DISTINCT line_no) AS n_lines
  FROM log_lines WHERE regexp_matches(log_file, '^runs/([^/]+)/slurm-(\d+)\.out$')
  GROUP BY ALL
)
SELECT run_id, arg_max(log_file, job) AS log_file, max(job) AS job, arg_max(n_lines, job) AS n_lines
FROM b GROUP BY run_id
