-- Distinct lines of task error logs that mention a problem.
WITH flagged AS (
  SELECT DISTINCT log_file FROM log_lines
  WHERE log_file LIKE '%.err' AND regexp_matches(line, '(?i)(error|warn|traceback|oom|memory)')
), rows AS (
  SELECT DISTINCT log_file, line_no, line FROM log_lines WHERE log_file IN (SELECT log_file FROM flagged)
)
SELECT line, count(DISTINCT log_file) AS n_logs, count(*) AS n_lines FROM rows GROUP BY line
