, landed_opens AS (
  SELECT t.export_id, t.contact_name, t.event_ts, min(r.loaded_at) AS landed
  FROM tagged t JOIN read_events r USING (export_id, row_no)
  WHERE t.step IS NULL AND t.event_action = 'initial_open' AND t.export_id IN (SELECT export_id FROM ok_exports)
  GROUP BY t.export_id, t.contact_name, t.event_ts
), due_alerts AS (
  SELECT *, greatest(event_ts + INTERVAL 90 DAY, landed) AS due FROM landed_opens
)
SELECT a.export_id, a.contact_name, a.event_ts AS last_open, a.due AS alert_at
FROM due_alerts a
WHERE a.due <= (SELECT max(loaded_at) FROM read_events)
  AND NOT EXISTS (SELECT 1 FROM landed_opens b
                  WHERE b.export_id = a.export_id AND b.contact_name = a.contact_name
                    AND b.event_ts > a.event_ts AND b.landed <= a.due)
