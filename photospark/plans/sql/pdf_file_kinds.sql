-- PDFs, modes and Gaussians per output file, and the grid it uses.
SELECT f.source, f.pdf_name, f.pdf_version,
       coalesce(bool_or(e.yvals IS NOT NULL), false) AS has_pdfs,
       coalesce(bool_or(e.zmode IS NOT NULL), false) AS has_modes,
       coalesce(bool_or(e.loc IS NOT NULL), false) AS has_gaussians,
       CAST(count(e.source) AS BIGINT) AS n_objects,
       CAST(coalesce(len(any_value(f.xvals)), 301) AS BIGINT) AS grid_points,
       any_value(f.xvals) IS NOT NULL AS grid_from_file
FROM pdf_files f LEFT JOIN pdf_estimates e USING (source)
GROUP BY f.source, f.pdf_name, f.pdf_version
