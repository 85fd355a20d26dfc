, clicks AS (
  SELECT export_id, row_no, lower(contact_email) AS reader, regexp_extract(lower(contact_email), '[^@]*$') AS domain,
         report_title, event_ts, contains(contact_email, '@') AND event_ts <> date_trunc('day', event_ts) AS timed
  FROM clean_events WHERE event_action = 'click'
), scanned AS (
  SELECT export_id, count(*) AS scanner_clicks FROM clicks a
  WHERE timed AND EXISTS (
    SELECT 1 FROM clicks b
    WHERE b.timed AND b.domain = a.domain AND b.report_title = a.report_title AND b.reader <> a.reader
      AND b.event_ts BETWEEN a.event_ts - INTERVAL 60 SECOND AND a.event_ts + INTERVAL 60 SECOND)
  GROUP BY export_id
), counted AS (
  SELECT k.*, coalesce(s.scanner_clicks, 0) AS scanner_clicks FROM kpis k LEFT JOIN scanned s USING (export_id)
), rates AS (
  SELECT *, x * 8 + x * 2 AS y, (x * 8 - (x * 8 + x * 2)) + x * 2 AS e
  FROM (SELECT *, CAST(total_clicks - scanner_clicks AS DOUBLE) / total_opens * 100 AS x FROM counted)
)
SELECT export_id, total_clicks, scanner_clicks, click_rate,
       CASE WHEN total_opens > 0 THEN
         (CASE WHEN y - floor(y) = 0.5 AND e > 0 THEN ceil(y) WHEN y - floor(y) = 0.5 AND e < 0 THEN floor(y)
               ELSE round_even(y, 0) END) / 10.0
       ELSE 0.0 END AS reader_click_rate
FROM rates
