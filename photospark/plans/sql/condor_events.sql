-- Executing and terminated events of pool job logs, year 2024.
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
