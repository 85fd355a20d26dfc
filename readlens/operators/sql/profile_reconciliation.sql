SELECT c.export_id, c.total_opens AS opens_clean, r.total_opens AS opens_raw,
       c.unique_readers AS readers_clean, r.unique_readers AS readers_raw,
       c.total_clicks AS clicks_clean, r.total_clicks AS clicks_raw,
       c.total_downloads AS downloads_clean, r.total_downloads AS downloads_raw,
       (SELECT count(*) FROM clean_events e WHERE e.export_id = c.export_id) AS kept_clean,
       (SELECT count(*) FROM raw_events e WHERE e.export_id = c.export_id) AS kept_raw
FROM kpis c JOIN raw_kpis r USING (export_id)
