-- Interval of each finished task: first finish, latest start before it.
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
), fin AS (
  SELECT log_file, task_id, arg_min(ts, line_no) AS end_ts, min(line_no) AS f_line
  FROM tasks WHERE event = 'Finished' GROUP BY log_file, task_id
), st AS (
  SELECT t.log_file, t.task_id, arg_max(t.ts, t.line_no) AS start_ts, arg_max(t.path, t.line_no) AS path,
         any_value(f.end_ts) AS end_ts
  FROM tasks t JOIN fin f ON t.log_file = f.log_file AND t.task_id = f.task_id AND t.line_no < f.f_line
  WHERE t.event = 'Starting'
  GROUP BY t.log_file, t.task_id
)
SELECT log_file, task_id, path, start_ts AS start, end_ts AS "end",
       (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS duration_s
FROM st
