SELECT export_id,
  count(*) FILTER (WHERE cls = 'iso') AS iso,
  count(*) FILTER (WHERE cls = 'month_first') AS month_first,
  count(*) FILTER (WHERE cls = 'unparseable') AS unparseable,
  count(*) FILTER (WHERE cls = 'null') AS null_dates
FROM (
  SELECT export_id,
    CASE WHEN event_date IS NULL THEN 'null'
         WHEN regexp_full_match(event_date, '(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?)?')
              AND try_cast(replace(event_date, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'iso'
         WHEN regexp_full_match(event_date, '(\d{2})/(\d{2})/(\d{4})( (\d{2}):(\d{2})(:(\d{2}))?)?')
              AND try_cast(substr(event_date, 7, 4) || '-' || substr(event_date, 1, 2) || '-' || substr(event_date, 4, 2)
                   || CASE WHEN length(event_date) = 10 THEN ' 00:00:00'
                           WHEN length(event_date) = 16 THEN substr(event_date, 11) || ':00'
                           ELSE substr(event_date, 11) END AS TIMESTAMP) IS NOT NULL THEN 'month_first'
         ELSE 'unparseable' END AS cls
  FROM read_events
)
GROUP BY export_id
