, t AS (
  SELECT 'top_reports' AS table_name, export_id, rank, label AS source_label, 40 AS width FROM (
    SELECT export_id, report_title AS label,
           CAST(row_number() OVER (PARTITION BY export_id ORDER BY count(*) DESC, report_title) AS INT) AS rank
    FROM opens WHERE event_source = 'email' AND report_title IS NOT NULL GROUP BY export_id, report_title)
  WHERE rank <= 5
  UNION ALL
  SELECT 'top_authors', export_id, rank, label, 40 FROM (
    SELECT export_id, authors AS label,
           CAST(row_number() OVER (PARTITION BY export_id ORDER BY count(*) DESC, authors) AS INT) AS rank
    FROM opens WHERE event_source = 'email' AND authors IS NOT NULL GROUP BY export_id, authors)
  WHERE rank <= 5
  UNION ALL
  SELECT 'top_readers', export_id, rank, contact_name, 28 FROM reader_list WHERE rank <= 10
  UNION ALL
  SELECT 'reader_list', export_id, rank, contact_name, 55 FROM reader_list
  UNION ALL
  SELECT 'top_products_raw', export_id, rank, label, 24 FROM (
    SELECT export_id, label, CAST(row_number() OVER (PARTITION BY export_id ORDER BY count(*) DESC, label) AS INT) AS rank
    FROM (SELECT export_id, trim(leaf_product, chars) AS label FROM raw_opens) WHERE label IS NOT NULL
    GROUP BY export_id, label)
  WHERE rank <= 6
)
SELECT table_name, export_id, rank, source_label,
       CASE WHEN length(source_label) > width THEN substr(source_label, 1, width) || '...' ELSE source_label END
         AS display_label
FROM t
