-- Estimator inputs from the labelled sample.
WITH flat AS (
  SELECT source, photometry.id AS id, photometry.redshift AS redshift, photometry.mag_u_lsst AS mag_u, photometry.mag_g_lsst AS mag_g, photometry.mag_r_lsst AS mag_r, photometry.mag_i_lsst AS mag_i, photometry.mag_z_lsst AS mag_z, photometry.mag_y_lsst AS mag_y, photometry.mag_err_u_lsst AS magerr_u, photometry.mag_err_g_lsst AS magerr_g, photometry.mag_err_r_lsst AS magerr_r, photometry.mag_err_i_lsst AS magerr_i, photometry.mag_err_z_lsst AS magerr_z, photometry.mag_err_y_lsst AS magerr_y FROM spec_sample
), p AS (
  SELECT source,
         id,
         CAST(redshift AS DOUBLE) AS redshift,
         CASE WHEN mag_u = -99 THEN NULL WHEN (mag_u IS NULL OR NOT isfinite(mag_u) OR mag_u = 99) THEN 27.79 ELSE CAST(mag_u AS DOUBLE) END AS mag_u,
         CASE WHEN mag_g = -99 THEN NULL WHEN (mag_g IS NULL OR NOT isfinite(mag_g) OR mag_g = 99) THEN 29.04 ELSE CAST(mag_g AS DOUBLE) END AS mag_g,
         CASE WHEN mag_r = -99 THEN NULL WHEN (mag_r IS NULL OR NOT isfinite(mag_r) OR mag_r = 99) THEN 29.06 ELSE CAST(mag_r AS DOUBLE) END AS mag_r,
         CASE WHEN mag_i = -99 THEN NULL WHEN (mag_i IS NULL OR NOT isfinite(mag_i) OR mag_i = 99) THEN 28.62 ELSE CAST(mag_i AS DOUBLE) END AS mag_i,
         CASE WHEN mag_z = -99 THEN NULL WHEN (mag_z IS NULL OR NOT isfinite(mag_z) OR mag_z = 99) THEN 27.98 ELSE CAST(mag_z AS DOUBLE) END AS mag_z,
         CASE WHEN mag_y = -99 THEN NULL WHEN (mag_y IS NULL OR NOT isfinite(mag_y) OR mag_y = 99) THEN 27.05 ELSE CAST(mag_y AS DOUBLE) END AS mag_y,
         CASE WHEN mag_u = -99 THEN NULL WHEN (mag_u IS NULL OR NOT isfinite(mag_u) OR mag_u = 99) OR magerr_u IS NULL OR NOT isfinite(magerr_u) OR magerr_u <= 0 THEN 0.1 ELSE CAST(magerr_u AS DOUBLE) END AS magerr_u,
         CASE WHEN mag_g = -99 THEN NULL WHEN (mag_g IS NULL OR NOT isfinite(mag_g) OR mag_g = 99) OR magerr_g IS NULL OR NOT isfinite(magerr_g) OR magerr_g <= 0 THEN 0.1 ELSE CAST(magerr_g AS DOUBLE) END AS magerr_g,
         CASE WHEN mag_r = -99 THEN NULL WHEN (mag_r IS NULL OR NOT isfinite(mag_r) OR mag_r = 99) OR magerr_r IS NULL OR NOT isfinite(magerr_r) OR magerr_r <= 0 THEN 0.1 ELSE CAST(magerr_r AS DOUBLE) END AS magerr_r,
         CASE WHEN mag_i = -99 THEN NULL WHEN (mag_i IS NULL OR NOT isfinite(mag_i) OR mag_i = 99) OR magerr_i IS NULL OR NOT isfinite(magerr_i) OR magerr_i <= 0 THEN 0.1 ELSE CAST(magerr_i AS DOUBLE) END AS magerr_i,
         CASE WHEN mag_z = -99 THEN NULL WHEN (mag_z IS NULL OR NOT isfinite(mag_z) OR mag_z = 99) OR magerr_z IS NULL OR NOT isfinite(magerr_z) OR magerr_z <= 0 THEN 0.1 ELSE CAST(magerr_z AS DOUBLE) END AS magerr_z,
         CASE WHEN mag_y = -99 THEN NULL WHEN (mag_y IS NULL OR NOT isfinite(mag_y) OR mag_y = 99) OR magerr_y IS NULL OR NOT isfinite(magerr_y) OR magerr_y <= 0 THEN 0.1 ELSE CAST(magerr_y AS DOUBLE) END AS magerr_y,
         coalesce(mag_u <> -99, true) AS observed_u,
         coalesce(mag_g <> -99, true) AS observed_g,
         coalesce(mag_r <> -99, true) AS observed_r,
         coalesce(mag_i <> -99, true) AS observed_i,
         coalesce(mag_z <> -99, true) AS observed_z,
         coalesce(mag_y <> -99, true) AS observed_y
  FROM flat
)
SELECT *, mag_i AS ref_mag, mag_u - mag_g AS c_ug, mag_g - mag_r AS c_gr, mag_r - mag_i AS c_ri, mag_i - mag_z AS c_iz, mag_z - mag_y AS c_zy FROM p
