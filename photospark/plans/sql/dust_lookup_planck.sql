-- HEALPix (nside 64, ring order) pixel and reddening of each distinct catalog row.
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
), a AS (
  SELECT source, row_index, objectId, l, b, sin(radians(b)) AS z,
         ((radians(l) / (pi() / 2)) % 4 + 4) % 4 AS tt
  FROM g
), eq AS (
  SELECT *, CAST(floor(64 * (0.5 + tt) - 64 * z * 0.75) AS BIGINT) AS jp,
            CAST(floor(64 * (0.5 + tt) + 64 * z * 0.75) AS BIGINT) AS jm,
            tt - floor(tt) AS tp, 64 * sqrt(3 * (1 - abs(z))) AS tmp
  FROM a
), px AS (
  SELECT source, row_index, objectId, z, tt, jp, jm,
         65 + jp - jm AS ir,
         CAST(floor(tp * tmp) AS BIGINT) AS cjp, CAST(floor((1 - tp) * tmp) AS BIGINT) AS cjm,
         abs(z) <= 2.0 / 3.0 AS belt, l IS NULL OR b IS NULL AS missing
  FROM eq
), pix AS (
  SELECT source, row_index, objectId,
         CASE WHEN missing THEN NULL
              WHEN belt THEN 2 * 64 * 63 + (ir - 1) * 256
                             + (CAST(floor((jp + jm - 64 + (1 - ir % 2) + 1) / 2) AS BIGINT) % 256 + 256) % 256
              WHEN z > 0 THEN 2 * (cjp + cjm + 1) * (cjp + cjm)
                              + (CAST(floor(tt * (cjp + cjm + 1)) AS BIGINT) % (4 * (cjp + cjm + 1)))
              ELSE 12 * 64 * 64 - 2 * (cjp + cjm + 1) * (cjp + cjm + 2)
                   + (CAST(floor(tt * (cjp + cjm + 1)) AS BIGINT) % (4 * (cjp + cjm + 1)))
         END AS pixel
  FROM px
)
SELECT p.source, p.row_index, p.objectId, CAST(p.pixel AS BIGINT) AS pixel, d.ebv
FROM pix p LEFT JOIN dust_healpix d ON d.pixel = p.pixel
