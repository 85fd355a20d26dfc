, m AS (
  SELECT export_id, month, count(*) FILTER (WHERE event_action = 'initial_open') AS opens
  FROM clean_events GROUP BY export_id, month
), span AS (
  SELECT export_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY export_id
), cal AS (
  SELECT export_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
), filled AS (
  SELECT c.export_id, c.month, coalesce(m.opens, 0) AS opens FROM cal c LEFT JOIN m USING (export_id, month)
), lagged AS (
  SELECT *, lag(opens) OVER (PARTITION BY export_id ORDER BY month) AS prev_opens FROM filled
)
SELECT export_id, month, opens, prev_opens, opens - prev_opens AS change,
       CASE WHEN prev_opens <> 0 THEN CAST(opens - prev_opens AS DOUBLE) / prev_opens * 100 END AS pct_change
FROM lagged
