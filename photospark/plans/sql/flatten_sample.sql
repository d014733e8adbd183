-- The grouped sample as root-level columns with standard names.
SELECT source,
       photometry.id AS id,
       photometry.redshift AS redshift,
       photometry.mag_u_lsst AS mag_u,
       photometry.mag_g_lsst AS mag_g,
       photometry.mag_r_lsst AS mag_r,
       photometry.mag_i_lsst AS mag_i,
       photometry.mag_z_lsst AS mag_z,
       photometry.mag_y_lsst AS mag_y,
       photometry.mag_err_u_lsst AS magerr_u,
       photometry.mag_err_g_lsst AS magerr_g,
       photometry.mag_err_r_lsst AS magerr_r,
       photometry.mag_err_i_lsst AS magerr_i,
       photometry.mag_err_z_lsst AS magerr_z,
       photometry.mag_err_y_lsst AS magerr_y
FROM spec_sample
