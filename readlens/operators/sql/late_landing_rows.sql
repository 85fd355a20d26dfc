SELECT c.export_id, c.row_no, c.event_ts, r.loaded_at,
       CAST(floor(date_diff('microsecond', c.event_ts, r.loaded_at) / 3600000000) AS BIGINT) AS lag_hours
FROM clean_events c JOIN read_events r USING (export_id, row_no)
WHERE date_diff('microsecond', c.event_ts, r.loaded_at) > CAST(7 AS BIGINT) * 86400 * 1000000
