, fo AS (SELECT export_id, contact_email, report_title, min(event_ts) AS first_open FROM opens GROUP BY ALL),
per_reader AS (
  SELECT f.export_id, f.report_title, f.contact_email,
         bool_or(c.event_action = 'click') AS clicked, bool_or(c.event_action = 'downloadproduct') AS downloaded
  FROM fo f LEFT JOIN clean_events c
    ON c.export_id = f.export_id AND c.contact_email = f.contact_email AND c.report_title = f.report_title
   AND c.event_action IN ('click', 'downloadproduct') AND c.event_ts >= f.first_open
  GROUP BY f.export_id, f.report_title, f.contact_email
)
SELECT export_id, report_title, count(*) AS openers,
       count(*) FILTER (WHERE coalesce(clicked, false)) AS clickers,
       count(*) FILTER (WHERE coalesce(clicked, false) AND coalesce(downloaded, false)) AS downloaders
FROM per_reader GROUP BY export_id, report_title
