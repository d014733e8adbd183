-- Shortest and longest job per pool-log host, ranked, with the run span.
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
), d AS (
  SELECT log_file, host, (epoch_us("end") - epoch_us(start)) / 1e6 AS s FROM iv WHERE start IS NOT NULL
), h AS (
  SELECT log_file, host, min(s) AS min_s, max(s) AS max_s, CAST(count(*) AS BIGINT) AS tasks FROM d GROUP BY ALL
), span AS (
  SELECT log_file, min(ts) FILTER (WHERE event = 'executing') AS run_start,
         max(ts) FILTER (WHERE event = 'terminated') AS run_end FROM ev GROUP BY log_file
)
SELECT h.log_file, h.host, h.min_s, h.max_s, h.tasks,
       CAST(rank() OVER (PARTITION BY h.log_file ORDER BY h.min_s, h.host) AS INTEGER) AS rank,
       s.run_start, s.run_end, (epoch_us(s.run_end) - epoch_us(s.run_start)) / 1e6 AS run_wall_s
FROM h LEFT JOIN span s USING (log_file)
