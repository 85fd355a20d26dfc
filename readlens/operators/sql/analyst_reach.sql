, parts AS (
  SELECT o.export_id, o.report_title, o.row_no, trim(u.part, ws.chars) AS author
  FROM (SELECT export_id, report_title, row_no, unnest(string_split(authors, ';')) AS part
        FROM opens WHERE authors IS NOT NULL) u
  JOIN opens o USING (export_id, row_no), ws
), credited AS (
  SELECT DISTINCT export_id, report_title, row_no, author FROM parts WHERE author <> ''
)
SELECT author, count(*) AS opens, count(DISTINCT export_id) AS exports_reached, count(DISTINCT report_title) AS titles
FROM credited GROUP BY author
