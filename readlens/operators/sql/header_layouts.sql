SELECT f.header, count(*) AS n_exports, any_value(h.status) AS status
FROM export_files f JOIN header_check h USING (export_id)
GROUP BY f.header
