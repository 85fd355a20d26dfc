SELECT export_id, CAST(isodow(event_ts) AS INT) AS weekday, CAST(hour(event_ts) AS INT) AS hour, count(*) AS opens
FROM opens GROUP BY ALL
