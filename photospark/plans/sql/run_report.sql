-- One report row per batch run: latest log span, files, output size, objects.
WITH spans AS (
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
), logs AS (
  SELECT DISTINCT log_file, regexp_extract(log_file, '^runs/([^/]+)/slurm-(\d+)\.out$', 1) AS run_id
  FROM log_lines WHERE regexp_matches(log_file, '^runs/([^/]+)/slurm-(\d+)\.out$')
), s AS (
  SELECT log_file, min(ts) FILTER (WHERE event = 'Starting') AS started,
         max(ts) FILTER (WHERE event = 'Finished') AS finished
  FROM tasks GROUP BY log_file
)
SELECT l.log_file, l.run_id, s.started, s.finished,
       (epoch_us(s.finished) - epoch_us(s.started)) / 1e6 AS wall_s,
       CASE WHEN s.started IS NULL THEN 'error' WHEN s.finished IS NULL THEN 'running' ELSE 'finished' END AS status
FROM logs l LEFT JOIN s USING (log_file)
), latest AS (
  SELECT regexp_extract(log_file, '^runs/([^/]+)/slurm-(\d+)\.out$', 1) AS run_id,
         arg_max(log_file, CAST(regexp_extract(log_file, '^runs/([^/]+)/slurm-(\d+)\.out$', 2) AS BIGINT)) AS latest_log
  FROM (SELECT DISTINCT log_file FROM log_lines WHERE regexp_matches(log_file, '^runs/([^/]+)/slurm-(\d+)\.out$'))
  GROUP BY 1
), runs AS (SELECT DISTINCT run_id FROM run_files),
counts AS (
  SELECT run_id, count(*) FILTER (WHERE area = 'input') AS n_inputs, count(*) FILTER (WHERE area = 'output') AS n_outputs,
         coalesce(sum(size_bytes) FILTER (WHERE area = 'output'), 0) AS output_bytes
  FROM run_files GROUP BY run_id
), objs AS (
  SELECT f.run_id, count(*) AS objects FROM pdf_estimates e JOIN pdf_files f USING (source) GROUP BY f.run_id
)
SELECT r.run_id, l.latest_log, s.started, s.finished, s.wall_s, coalesce(s.status, 'error') AS status,
       CAST(coalesce(c.n_inputs, 0) AS BIGINT) AS n_inputs, CAST(coalesce(c.n_outputs, 0) AS BIGINT) AS n_outputs,
       CAST(coalesce(c.output_bytes, 0) AS BIGINT) AS output_bytes, CAST(coalesce(o.objects, 0) AS BIGINT) AS objects
FROM runs r LEFT JOIN latest l USING (run_id) LEFT JOIN spans s ON s.log_file = l.latest_log
LEFT JOIN counts c USING (run_id) LEFT JOIN objs o USING (run_id)
