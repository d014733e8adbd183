-- First and last MM/DD HH:MM:SS stamp of each pool log, by line order, year 2024.
WITH s AS (
  SELECT log_file, line_no,
         regexp_extract(line, '(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})', ['mo', 'd', 'h', 'mi', 's']) AS g
  FROM log_lines
  WHERE log_file LIKE 'condor/%' AND regexp_matches(line, '(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})')
), t AS (
  SELECT log_file, line_no,
         make_timestamp(2024, CAST(g.mo AS BIGINT), CAST(g.d AS BIGINT), CAST(g.h AS BIGINT), CAST(g.mi AS BIGINT), CAST(g.s AS DOUBLE)) AS ts
  FROM s
)
SELECT log_file, arg_min(ts, line_no) AS first_ts, arg_max(ts, line_no) AS last_ts,
       (epoch_us(arg_max(ts, line_no)) - epoch_us(arg_min(ts, line_no))) / 1e6 AS span_s
FROM t GROUP BY log_file
