-- Per log: first start to the last finish with the same description; total last.
WITH ev AS (
WITH m AS (
  SELECT DISTINCT log_file, line_no, line,
         regexp_extract(line, '(?s)(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?: (\S+): (.*)',
                        ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'ev', 'descr']) AS g
  FROM log_lines
  WHERE regexp_matches(line, '(?s)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?: \S+: ')
)
SELECT log_file, line_no,
       CAST(g.y || '-' || g.mo || '-' || g.d || ' ' || g.h || ':' || g.mi || ':' || g.s || '.'
                || rpad(left(g.f, 6), 6, '0') AS TIMESTAMP) AS ts,
       g.ev AS event, g.descr AS description
FROM m
WHERE g.ev IN ('Starting', 'Finished')
), firsts AS (
  SELECT log_file, arg_min(ts, line_no) AS start, arg_min(description, line_no) AS description, min(line_no) AS sl
  FROM ev WHERE event = 'Starting' GROUP BY log_file
), per_log AS (
  SELECT f.log_file, f.start, f.description,
         coalesce((SELECT arg_max(e.ts, e.line_no) FROM ev e
                   WHERE e.log_file = f.log_file AND e.event = 'Finished' AND e.description = f.description
                     AND e.line_no > f.sl), f.start) AS finish
  FROM firsts f
)
SELECT log_file, start, description, finish, (epoch_us(finish) - epoch_us(start)) / 1e6 AS duration_s FROM per_log
UNION ALL
SELECT NULL, NULL, NULL, NULL, coalesce(sum(epoch_us(finish) - epoch_us(start)), 0) / 1e6 FROM per_log
