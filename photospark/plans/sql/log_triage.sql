-- Logs with lines mentioning error, warn, traceback, oom or memory, any case.
WITH m AS (
  SELECT DISTINCT log_file, line_no, line FROM log_lines
  WHERE regexp_matches(line, '(?i)(error|warn|traceback|oom|memory)')
)
SELECT log_file, count(*) AS matching_lines, arg_min(line, line_no) AS first_match
FROM m GROUP BY log_file
