, agg AS (
  SELECT a.account, count(DISTINCT a.export_id) AS n_exports, min(c.event_ts) AS date_min, max(c.event_ts) AS date_max,
         count(c.row_no) FILTER (WHERE c.event_action = 'initial_open') AS total_opens,
         count(DISTINCT c.contact_name) FILTER (WHERE c.event_action = 'initial_open') AS unique_readers,
         count(c.row_no) FILTER (WHERE c.event_action = 'click') AS total_clicks,
         count(c.row_no) FILTER (WHERE c.event_action = 'downloadproduct') AS total_downloads
  FROM account_of a LEFT JOIN clean_events c USING (export_id)
  GROUP BY a.account
), ax AS (
  SELECT *, x * 8 + x * 2 AS y, (x * 8 - (x * 8 + x * 2)) + x * 2 AS e
  FROM (SELECT *, CAST(total_clicks AS DOUBLE) / total_opens * 100 AS x FROM agg)
)
SELECT account, n_exports, date_min, date_max, total_opens, unique_readers, total_clicks,
       CASE WHEN total_opens > 0 THEN
         (CASE WHEN y - floor(y) = 0.5 AND e > 0 THEN ceil(y) WHEN y - floor(y) = 0.5 AND e < 0 THEN floor(y)
               ELSE round_even(y, 0) END) / 10.0
       ELSE 0.0 END AS click_rate,
       total_downloads
FROM ax
