-- Skinny rows with magnitudes corrected by the HEALPix reddening map.
WITH p AS (
WITH skinny AS (
SELECT objectId,
       CASE WHEN isfinite(coord_ra) THEN coord_ra END AS coord_ra,
       CASE WHEN isfinite(coord_dec) THEN coord_dec END AS coord_dec,
       detect_isPrimary,
       CASE WHEN isfinite(u_cModelFlux) AND u_cModelFlux > 0 THEN 31.4 - 2.5 * log10(u_cModelFlux) END AS mag_u,
       CASE WHEN isfinite(g_cModelFlux) AND g_cModelFlux > 0 THEN 31.4 - 2.5 * log10(g_cModelFlux) END AS mag_g,
       CASE WHEN isfinite(r_cModelFlux) AND r_cModelFlux > 0 THEN 31.4 - 2.5 * log10(r_cModelFlux) END AS mag_r,
       CASE WHEN isfinite(i_cModelFlux) AND i_cModelFlux > 0 THEN 31.4 - 2.5 * log10(i_cModelFlux) END AS mag_i,
       CASE WHEN isfinite(z_cModelFlux) AND z_cModelFlux > 0 THEN 31.4 - 2.5 * log10(z_cModelFlux) END AS mag_z,
       CASE WHEN isfinite(y_cModelFlux) AND y_cModelFlux > 0 THEN 31.4 - 2.5 * log10(y_cModelFlux) END AS mag_y,
       CASE WHEN isfinite(u_cModelFlux) AND u_cModelFlux > 0 AND isfinite(u_cModelFluxErr) THEN u_cModelFluxErr / (0.4 * ln(10) * u_cModelFlux) END AS magerr_u,
       CASE WHEN isfinite(g_cModelFlux) AND g_cModelFlux > 0 AND isfinite(g_cModelFluxErr) THEN g_cModelFluxErr / (0.4 * ln(10) * g_cModelFlux) END AS magerr_g,
       CASE WHEN isfinite(r_cModelFlux) AND r_cModelFlux > 0 AND isfinite(r_cModelFluxErr) THEN r_cModelFluxErr / (0.4 * ln(10) * r_cModelFlux) END AS magerr_r,
       CASE WHEN isfinite(i_cModelFlux) AND i_cModelFlux > 0 AND isfinite(i_cModelFluxErr) THEN i_cModelFluxErr / (0.4 * ln(10) * i_cModelFlux) END AS magerr_i,
       CASE WHEN isfinite(z_cModelFlux) AND z_cModelFlux > 0 AND isfinite(z_cModelFluxErr) THEN z_cModelFluxErr / (0.4 * ln(10) * z_cModelFlux) END AS magerr_z,
       CASE WHEN isfinite(y_cModelFlux) AND y_cModelFlux > 0 AND isfinite(y_cModelFluxErr) THEN y_cModelFluxErr / (0.4 * ln(10) * y_cModelFlux) END AS magerr_y,
       source, row_index
FROM catalog_objects
), chunk_sizes AS (
  SELECT source, n_rows, k, CAST(ceil(n_rows / k) AS BIGINT) AS size
  FROM (SELECT source, COUNT(*) AS n_rows, CAST(ceil(COUNT(*) / 150000) AS BIGINT) AS k
        FROM catalog_objects GROUP BY source) AS c
), positioned AS (
  SELECT s.*, z.size, ROW_NUMBER() OVER (PARTITION BY s.source ORDER BY s.row_index) - 1 AS pos
  FROM skinny AS s JOIN chunk_sizes AS z USING (source)
)
SELECT row_index, objectId, coord_ra, coord_dec, detect_isPrimary, mag_u, mag_g, mag_r, mag_i, mag_z, mag_y, magerr_u, magerr_g, magerr_r, magerr_i, magerr_z, magerr_y, source, CAST(floor(pos / size) AS BIGINT) AS chunk,
       regexp_replace(regexp_extract(source, '([^/]*)$', 1), '\.[^.]*$', '') || '-part' || CAST(CAST(floor(pos / size) AS BIGINT) AS VARCHAR) || '.hdf5' AS output_name
FROM positioned
), d AS (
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
)
SELECT p.objectId, p.coord_ra, p.coord_dec, p.detect_isPrimary, d.ebv,
       p.mag_u - d.ebv * 4.81 AS mag_u,
       p.mag_g - d.ebv * 3.64 AS mag_g,
       p.mag_r - d.ebv * 2.70 AS mag_r,
       p.mag_i - d.ebv * 2.06 AS mag_i,
       p.mag_z - d.ebv * 1.58 AS mag_z,
       p.mag_y - d.ebv * 1.31 AS mag_y,
       p.magerr_u, p.magerr_g, p.magerr_r, p.magerr_i, p.magerr_z, p.magerr_y,
       p.source, p.chunk, p.output_name
FROM p LEFT JOIN d ON d.source = p.source AND d.row_index = p.row_index
