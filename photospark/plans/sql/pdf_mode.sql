-- Grid point at the first maximum of each gridded PDF.
SELECT e.source, e.row_index, e.objectId,
       CASE WHEN e.yvals IS NULL OR len(e.yvals) = 0 OR list_bool_or(list_transform(e.yvals, lambda v: isnan(v))) THEN NULL
            ELSE coalesce(f.xvals, (SELECT list(i * 0.01 ORDER BY i) FROM range(301) t(i)))[list_position(e.yvals, list_max(e.yvals))]
       END AS mode_z
FROM pdf_estimates e LEFT JOIN pdf_files f USING (source)
