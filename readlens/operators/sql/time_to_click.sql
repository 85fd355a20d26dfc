, fo AS (SELECT export_id, contact_email, report_title, min(event_ts) AS first_open FROM opens GROUP BY ALL)
SELECT f.export_id, f.contact_email, f.report_title, f.first_open, min(c.event_ts) AS first_click,
       CAST(floor(date_diff('microsecond', f.first_open, min(c.event_ts)) / 1000000) AS BIGINT) AS seconds
FROM fo f JOIN clean_events c
  ON c.export_id = f.export_id AND c.contact_email = f.contact_email AND c.report_title = f.report_title
 AND c.event_action = 'click' AND c.event_ts >= f.first_open
GROUP BY f.export_id, f.contact_email, f.report_title, f.first_open
