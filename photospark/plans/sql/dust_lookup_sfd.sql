-- Reddening of each distinct catalog row, bilinear in the 256 x 256 polar images.
WITH g AS (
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
), p AS (
  SELECT source, row_index, objectId, l, b, CASE WHEN b >= 0 THEN 1 ELSE -1 END AS n FROM g
), xy AS (
  SELECT source, row_index, objectId, n,
         least(greatest(128 * sqrt(1 - n * sin(radians(b))) * cos(radians(l)) + 128 - 0.5, 0), 255) AS x,
         least(greatest(-128 * n * sqrt(1 - n * sin(radians(b))) * sin(radians(l)) + 128 - 0.5, 0), 255) AS y,
         l IS NULL AS missing
  FROM p
), c AS (
  SELECT *, CAST(least(floor(x), 254) AS INTEGER) AS x0, CAST(least(floor(y), 254) AS INTEGER) AS y0 FROM xy
)
SELECT c.source, c.row_index, c.objectId,
       CASE WHEN c.missing THEN NULL ELSE
         v00.ebv * (1 - (c.x - c.x0)) * (1 - (c.y - c.y0)) + v10.ebv * (c.x - c.x0) * (1 - (c.y - c.y0))
         + v01.ebv * (1 - (c.x - c.x0)) * (c.y - c.y0) + v11.ebv * (c.x - c.x0) * (c.y - c.y0) END AS ebv
FROM c
LEFT JOIN dust_sfd v00 ON v00.hemisphere = c.n AND v00.x = c.x0 AND v00.y = c.y0
LEFT JOIN dust_sfd v10 ON v10.hemisphere = c.n AND v10.x = c.x0 + 1 AND v10.y = c.y0
LEFT JOIN dust_sfd v01 ON v01.hemisphere = c.n AND v01.x = c.x0 AND v01.y = c.y0 + 1
LEFT JOIN dust_sfd v11 ON v11.hemisphere = c.n AND v11.x = c.x0 + 1 AND v11.y = c.y0 + 1
