SELECT o.export_id, o.contact_name, max(o.event_ts) AS last_open,
       CAST(date_diff('day', CAST(max(o.event_ts) AS DATE), CAST(any_value(k.date_max) AS DATE)) AS INT) AS days_idle
FROM opens o JOIN kpis k USING (export_id)
GROUP BY o.export_id, o.contact_name
HAVING date_diff('day', CAST(max(o.event_ts) AS DATE), CAST(any_value(k.date_max) AS DATE)) > 90
