SELECT export_id, contact_email, arg_min_null(contact_name, row_no) AS contact_name,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       count(*) FILTER (WHERE event_action = 'initial_open') AS opens,
       count(*) FILTER (WHERE event_action = 'click') AS clicks,
       count(*) FILTER (WHERE event_action = 'downloadproduct') AS downloads,
       count(DISTINCT month) AS active_months
FROM clean_events GROUP BY export_id, contact_email
