-- Starts, failures and completion per run and input path.
WITH tasks AS (
WITH m AS (
  SELECT DISTINCT log_file, line_no, line,
         regexp_extract(line, '(?s)(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?: (\S+): (.*)',
                        ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'ev', 'descr']) AS g
  FROM log_lines
  WHERE regexp_matches(line, '(?s)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?: \S+: ')
), ev AS (
  SELECT log_file, line_no,
         CAST(g.y || '-' || g.mo || '-' || g.d || ' ' || g.h || ':' || g.mi || ':' || g.s || '.'
                || rpad(left(g.f, 6), 6, '0') AS TIMESTAMP) AS ts,
         g.ev AS event, g.descr AS description
  FROM m WHERE g.ev IN ('Starting', 'Finished')
)
SELECT log_file, line_no, ts, event,
       regexp_extract(description, '(?s)^rail-estimate (.*) id=(\d+)$', 1) AS path,
       CAST(regexp_extract(description, '(?s)^rail-estimate (.*) id=(\d+)$', 2) AS BIGINT) AS task_id
FROM ev
WHERE regexp_matches(description, '(?s)^rail-estimate (.*) id=(\d+)$')
), bt AS (
  SELECT *, regexp_extract(log_file, '^runs/([^/]+)/slurm-(\d+)\.out$', 1) AS run_id
  FROM tasks WHERE regexp_matches(log_file, '^runs/([^/]+)/slurm-(\d+)\.out$')
), fails AS (
  SELECT DISTINCT log_file, line_no,
         CAST(regexp_extract(line, 'Error: child process returned failure: .*?\bid=(\d+),', 1) AS BIGINT) AS task_id
  FROM log_lines
  WHERE regexp_matches(line, 'Error: child process returned failure: .*?\bid=(\d+),')
), started AS (
  SELECT DISTINCT log_file, run_id, task_id, path FROM bt WHERE event = 'Starting'
)
SELECT a.run_id, a.path, a.attempts,
       CAST(coalesce(f.failures, 0) AS BIGINT) AS failures,
       coalesce(d.finished, false) AS finished
FROM (SELECT run_id, path, count(*) AS attempts FROM bt WHERE event = 'Starting' GROUP BY ALL) a
LEFT JOIN (SELECT s.run_id, s.path, count(*) AS failures FROM fails x JOIN started s
           ON x.log_file = s.log_file AND x.task_id = s.task_id GROUP BY ALL) f USING (run_id, path)
LEFT JOIN (SELECT DISTINCT run_id, path, true AS finished FROM bt WHERE event = 'Finished') d USING (run_id, path)
