SELECT r.export_id, count(*) AS rows, min(r.loaded_at) AS first_loaded_at, max(r.loaded_at) AS last_loaded_at,
       any_value(c.latest_event_ts) AS latest_event_ts,
       CAST(floor(date_diff('microsecond', any_value(c.latest_event_ts), max(r.loaded_at)) / 3600000000) AS BIGINT)
         AS trail_hours
FROM read_events r
LEFT JOIN (SELECT export_id, max(event_ts) AS latest_event_ts FROM clean_events GROUP BY export_id) c USING (export_id)
GROUP BY r.export_id
