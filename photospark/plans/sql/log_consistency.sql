-- Unfinished tasks, finishes without a start and balance per log.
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
), cev AS (
WITH l AS (SELECT DISTINCT log_file, line_no, line FROM log_lines),
e AS (
  SELECT log_file, line_no, line,
         CASE WHEN regexp_matches(line, '(?s)[.](\d+)[.].*(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2}) Job executing.*<') THEN 'executing'
              WHEN regexp_matches(line, '(?s)[.](\d+)[.].*(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2}) Job terminated') THEN 'terminated' END AS event
  FROM l
), p AS (
  SELECT *, CASE WHEN event = 'executing'
                 THEN regexp_extract(line, '(?s)[.](\d+)[.].*(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2}) Job executing.*<', ['t', 'mo', 'd', 'h', 'mi', 's'])
                 ELSE regexp_extract(line, '(?s)[.](\d+)[.].*(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2}) Job terminated', ['t', 'mo', 'd', 'h', 'mi', 's']) END AS g
  FROM e WHERE event IS NOT NULL
)
SELECT log_file, line_no,
       make_timestamp(2024, CAST(g.mo AS BIGINT), CAST(g.d AS BIGINT), CAST(g.h AS BIGINT), CAST(g.mi AS BIGINT), CAST(g.s AS DOUBLE)) AS ts,
       event, CAST(regexp_extract(line, '[.](\d+)[.]', 1) AS BIGINT) AS task_id,
       CASE WHEN event = 'executing' THEN regexp_extract(line, '(?s)^[^<]*<(.*):', 1) END AS host
FROM p
), ev AS (
  SELECT log_file, line_no, task_id, CASE WHEN event = 'Starting' THEN 'start' ELSE 'finish' END AS kind
  FROM tasks WHERE regexp_matches(log_file, '^runs/([^/]+)/slurm-(\d+)\.out$')
  UNION ALL
  SELECT log_file, line_no, task_id, CASE WHEN event = 'executing' THEN 'start' ELSE 'finish' END
  FROM cev WHERE log_file LIKE 'condor/%'
), per_task AS (
  SELECT log_file, task_id, min(line_no) FILTER (WHERE kind = 'start') AS fs,
         max(line_no) FILTER (WHERE kind = 'start') AS ls, max(line_no) FILTER (WHERE kind = 'finish') AS lf
  FROM ev GROUP BY ALL
)
SELECT e.log_file,
       CAST(count(*) FILTER (WHERE e.kind = 'start') AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE e.kind = 'finish') AS BIGINT) AS finishes,
       CAST((SELECT count(*) FROM per_task p WHERE p.log_file = e.log_file AND p.ls IS NOT NULL
             AND (p.lf IS NULL OR p.lf < p.ls)) AS BIGINT) AS unfinished,
       CAST(count(*) FILTER (WHERE e.kind = 'finish' AND (p.fs IS NULL OR p.fs > e.line_no)) AS BIGINT) AS orphans,
       count(*) FILTER (WHERE e.kind = 'start') = count(*) FILTER (WHERE e.kind = 'finish') AS balanced
FROM ev e JOIN per_task p USING (log_file, task_id)
GROUP BY e.log_file
