SELECT report_title, opens, clicks, downloads, exports_reached, distinct_readers,
       row_number() OVER (ORDER BY opens DESC, report_title) AS rank
FROM (
  SELECT report_title,
         count(*) FILTER (WHERE event_action = 'initial_open') AS opens,
         count(*) FILTER (WHERE event_action = 'click') AS clicks,
         count(*) FILTER (WHERE event_action = 'downloadproduct') AS downloads,
         count(DISTINCT export_id) FILTER (WHERE event_action = 'initial_open') AS exports_reached,
         count(DISTINCT (export_id, contact_email)) FILTER (WHERE event_action = 'initial_open') AS distinct_readers
  FROM clean_events GROUP BY report_title
)
