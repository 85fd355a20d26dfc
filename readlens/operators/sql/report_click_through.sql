, r AS (
  SELECT export_id, report_title,
         count(*) FILTER (WHERE event_action = 'initial_open') AS opens,
         count(*) FILTER (WHERE event_action = 'click') AS clicks
  FROM clean_events WHERE event_action IN ('initial_open', 'click') GROUP BY ALL
), rx AS (
  SELECT *, x * 8 + x * 2 AS y, (x * 8 - (x * 8 + x * 2)) + x * 2 AS e
  FROM (SELECT *, CAST(clicks AS DOUBLE) / opens * 100 AS x FROM r)
)
SELECT export_id, report_title, opens, clicks,
       CASE WHEN opens > 0 THEN
         (CASE WHEN y - floor(y) = 0.5 AND e > 0 THEN ceil(y) WHEN y - floor(y) = 0.5 AND e < 0 THEN floor(y)
               ELSE round_even(y, 0) END) / 10.0
       ELSE 0.0 END AS click_rate
FROM rx
