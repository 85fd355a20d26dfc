, read AS (
  SELECT export_id, lower(contact_email) AS reader, report_title AS title FROM opens
  UNION
  SELECT export_id, lower(trim(contact_email, ws.chars)), trim(report_title, ws.chars) FROM portal_reads, ws
  WHERE trim(contact_email, ws.chars) <> '' AND trim(report_title, ws.chars) <> ''
), shared AS (
  SELECT a.title, b.title AS other, count(*) AS n
  FROM read a JOIN read b ON a.export_id = b.export_id AND a.reader = b.reader AND a.title <> b.title
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY title ORDER BY n DESC, other) AS INT) AS rank FROM shared
)
SELECT title AS report_title, rank, other AS related_title, n AS shared_readers,
       n / (SELECT count(*) FROM read r WHERE r.title = ranked.title) AS share
FROM ranked WHERE rank <= 5
