-- Complete rows of the skinny table inside the magnitude cuts.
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
SELECT objectId, coord_ra, coord_dec, detect_isPrimary, mag_u, mag_g, mag_r, mag_i, mag_z, mag_y, magerr_u, magerr_g, magerr_r, magerr_i, magerr_z, magerr_y, source,
       regexp_replace(regexp_extract(source, '([^/]*)$', 1), '\.[^.]*$', '') || '-part' || CAST(CAST(floor(pos / size) AS BIGINT) AS VARCHAR) || '.hdf5' AS output_name
FROM positioned
WHERE objectId IS NOT NULL AND coord_ra IS NOT NULL AND coord_dec IS NOT NULL AND detect_isPrimary IS NOT NULL AND mag_u IS NOT NULL AND magerr_u IS NOT NULL AND mag_g IS NOT NULL AND magerr_g IS NOT NULL AND mag_r IS NOT NULL AND magerr_r IS NOT NULL AND mag_i IS NOT NULL AND magerr_i IS NOT NULL AND mag_z IS NOT NULL AND magerr_z IS NOT NULL AND mag_y IS NOT NULL AND magerr_y IS NOT NULL
  AND mag_i < 24.5 AND mag_u > 16 AND mag_u < 26 AND mag_g > 16 AND mag_g < 26 AND mag_r > 16 AND mag_r < 26 AND mag_i > 16 AND mag_i < 26 AND mag_z > 16 AND mag_z < 26 AND mag_y > 16 AND mag_y < 26
