, requests AS (
  SELECT DISTINCT run_id, export_id, entry_point, requested_at FROM report_runs
), held AS (
  SELECT run_id, s.export_id, 'web' AS entry_point, row_no, contact_name, contact_email, lower(event_action) AS action,
         report_title, event_ts, loaded_at <= requested_at AS early
  FROM requests JOIN survivors s USING (export_id) WHERE entry_point = 'web'
  UNION ALL
  SELECT run_id, g.export_id, 'cli', row_no, contact_name, contact_email,
         CASE event_action WHEN 'DownloadProduct' THEN 'downloadproduct' WHEN 'downloadproduct' THEN 'other'
                           ELSE event_action END,
         report_title, event_ts, loaded_at <= requested_at
  FROM requests JOIN raw_good g USING (export_id) WHERE entry_point = 'cli'
), versions AS (
  SELECT *, 'now' AS version FROM held
  UNION ALL
  SELECT *, 'then' FROM held WHERE early
), kept AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY run_id, version, contact_email, action, report_title, event_ts
                             ORDER BY row_no) = 1
), figures AS (
  SELECT run_id, version,
         count(*) FILTER (WHERE action = 'initial_open') AS opens,
         count(DISTINCT contact_name) FILTER (WHERE action = 'initial_open' OR entry_point = 'cli') AS readers,
         count(*) FILTER (WHERE action = 'click') AS clicks,
         count(*) FILTER (WHERE action = 'downloadproduct') AS downloads
  FROM kept GROUP BY ALL
)
SELECT r.run_id, r.export_id, r.entry_point, r.requested_at,
       coalesce(t.opens, 0) AS total_opens_then, n.opens AS total_opens_now,
       coalesce(t.readers, 0) AS unique_readers_then, n.readers AS unique_readers_now,
       coalesce(t.clicks, 0) AS total_clicks_then, n.clicks AS total_clicks_now,
       coalesce(t.downloads, 0) AS total_downloads_then, n.downloads AS total_downloads_now
FROM requests r
JOIN figures n ON n.run_id = r.run_id AND n.version = 'now'
LEFT JOIN figures t ON t.run_id = r.run_id AND t.version = 'then'
WHERE (coalesce(t.opens, 0), coalesce(t.readers, 0), coalesce(t.clicks, 0), coalesce(t.downloads, 0))
   <> (n.opens, n.readers, n.clicks, n.downloads)
