, listed AS (
  SELECT report_title, leaf_product, list_filter(list_transform(string_split(authors, ';'), lambda a: trim(a, ws.chars)), lambda a: a <> '') AS parts
  FROM clean_events, ws
), named AS (
  SELECT report_title, leaf_product,
         nullif(list_filter(parts, lambda a, i: list_position(parts, a) = i), []) AS authors
  FROM listed
), lists AS (
  SELECT report_title, authors FROM named WHERE authors IS NOT NULL GROUP BY report_title, authors
  QUALIFY row_number() OVER (PARTITION BY report_title ORDER BY count(*) DESC, array_to_string(authors, '; ')) = 1
), products AS (
  SELECT report_title, leaf_product FROM named WHERE leaf_product IS NOT NULL GROUP BY report_title, leaf_product
  QUALIFY row_number() OVER (PARTITION BY report_title ORDER BY count(*) DESC, leaf_product) = 1
)
SELECT n.report_title, any_value(l.authors) AS authors, any_value(p.leaf_product) AS leaf_product, count(*) AS events,
       count(*) FILTER (WHERE n.authors IS NULL AND l.authors IS NOT NULL) AS authors_filled,
       count(*) FILTER (WHERE n.leaf_product IS NULL AND p.leaf_product IS NOT NULL) AS products_filled
FROM named n LEFT JOIN lists l USING (report_title) LEFT JOIN products p USING (report_title)
GROUP BY n.report_title
