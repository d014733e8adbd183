-- Per host, periods of constant running-job count: zero-length steps dropped, equal neighbours merged.
WITH ev AS (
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
), iv AS (
  SELECT t.log_file, t.line_no, t.task_id,
         (SELECT arg_max(x.host, x.line_no) FROM ev x WHERE x.log_file = t.log_file AND x.task_id = t.task_id
            AND x.event = 'executing' AND x.line_no < t.line_no) AS host,
         (SELECT arg_max(x.ts, x.line_no) FROM ev x WHERE x.log_file = t.log_file AND x.task_id = t.task_id
            AND x.event = 'executing' AND x.line_no < t.line_no) AS start,
         t.ts AS "end"
  FROM ev t WHERE t.event = 'terminated'
), deltas AS (
  SELECT log_file, line_no, ts, task_id, host, 1 AS delta, 0 AS kind FROM ev WHERE event = 'executing'
  UNION ALL
  SELECT log_file, line_no, "end", task_id, host, -1, 1 FROM iv WHERE start IS NOT NULL
), tl AS (
  SELECT log_file, ts, task_id, host, delta,
         row_number() OVER w AS seq,
         sum(delta) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS active,
         sum(delta) OVER (PARTITION BY log_file, host ORDER BY ts, task_id, host, kind, line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS host_active,
         lead(ts) OVER w AS next_ts,
         lead(ts) OVER (PARTITION BY log_file, host ORDER BY ts, task_id, host, kind, line_no) AS host_next_ts
  FROM deltas
  WINDOW w AS (PARTITION BY log_file ORDER BY ts, task_id, host, kind, line_no)
), steps AS (
  SELECT log_file, host, ts AS start, host_next_ts AS "end", host_active AS level
  FROM tl WHERE host_next_ts IS NOT NULL AND host_next_ts <> ts
), flagged AS (
  SELECT *, CASE WHEN level IS DISTINCT FROM lag(level) OVER (PARTITION BY log_file, host ORDER BY start)
                 THEN 1 ELSE 0 END AS new_island
  FROM steps
), islands AS (
  SELECT *, sum(new_island) OVER (PARTITION BY log_file, host ORDER BY start
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM flagged
)
SELECT log_file, host, min(start) AS start,
       (epoch_us(max("end")) - epoch_us(min(start))) / 1e6 AS duration_s, CAST(any_value(level) AS BIGINT) AS active
FROM islands GROUP BY log_file, host, island
