-- ICRS to Galactic coordinates, one row per distinct (source, row_index).
WITH d AS (
  SELECT source, row_index, any_value(objectId) AS objectId,
         any_value(coord_ra) AS ra, any_value(coord_dec) AS dec
  FROM catalog_objects GROUP BY source, row_index
), r AS (
  SELECT *, radians(dec) AS dr, radians(ra - 192.85948) AS dra,
         radians(27.12825) AS dp
  FROM d
)
SELECT source, row_index, objectId,
       CASE WHEN isfinite(ra) AND isfinite(dec) THEN
         ((122.93192 - degrees(atan2(cos(dr) * sin(dra), sin(dr) * cos(dp) - cos(dr) * sin(dp) * cos(dra)))) % 360 + 360) % 360
       END AS l,
       CASE WHEN isfinite(ra) AND isfinite(dec) THEN
         degrees(asin(sin(dr) * sin(dp) + cos(dr) * cos(dp) * cos(dra)))
       END AS b
FROM r
