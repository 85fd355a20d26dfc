, gaps AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER w >= INTERVAL 30 MINUTE, true) AS starts
  FROM clean_events WINDOW w AS (PARTITION BY export_id, contact_email ORDER BY event_ts, row_no)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY export_id, contact_email ORDER BY event_ts, row_no) AS visit FROM gaps
)
SELECT export_id, contact_email, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_action = 'initial_open') AS opens,
       count(*) FILTER (WHERE event_action = 'click') AS clicks,
       count(*) FILTER (WHERE event_action = 'downloadproduct') AS downloads,
       count(DISTINCT report_title) AS titles
FROM numbered GROUP BY export_id, contact_email, visit
