-- Task start and finish events of the estimation program, with path and id.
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
