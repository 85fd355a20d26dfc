, cubed AS (
  SELECT grouping(account) = 0 AS by_account, grouping(leaf_product) = 0 AS by_product, grouping(month) = 0 AS by_month,
         account, leaf_product, month,
         count(*) FILTER (WHERE event_action = 'initial_open') AS opens,
         count(*) FILTER (WHERE event_action = 'click') AS clicks,
         count(*) FILTER (WHERE event_action = 'downloadproduct') AS downloads,
         count(DISTINCT contact_name) FILTER (WHERE event_action = 'initial_open') AS unique_readers
  FROM clean_events JOIN account_of USING (export_id) GROUP BY CUBE (account, leaf_product, month)
), rates AS (
  SELECT *, x * 8 + x * 2 AS y, (x * 8 - (x * 8 + x * 2)) + x * 2 AS e
  FROM (SELECT *, CAST(clicks AS DOUBLE) / opens * 100 AS x FROM cubed)
)
SELECT by_account, by_product, by_month, account, leaf_product, month, opens, clicks, downloads, unique_readers,
       CASE WHEN opens > 0 THEN
         (CASE WHEN y - floor(y) = 0.5 AND e > 0 THEN ceil(y) WHEN y - floor(y) = 0.5 AND e < 0 THEN floor(y)
               ELSE round_even(y, 0) END) / 10.0
       ELSE 0.0 END AS click_rate
FROM rates
