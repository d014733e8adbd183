-- Distinct line texts of every log that has a line mentioning a problem.
SELECT DISTINCT line FROM log_lines
WHERE log_file IN (SELECT log_file FROM log_lines WHERE regexp_matches(line, '(?i)(error|warn|traceback|oom|memory)'))
