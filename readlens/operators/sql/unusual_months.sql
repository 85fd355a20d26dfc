, m AS (
  SELECT export_id, month, count(*) FILTER (WHERE event_action = 'initial_open') AS opens
  FROM clean_events GROUP BY export_id, month
), span AS (
  SELECT export_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY export_id
), cal AS (
  SELECT export_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
), filled AS (
  SELECT c.export_id, c.month, coalesce(m.opens, 0) AS opens FROM cal c LEFT JOIN m USING (export_id, month)
), full_months AS (
  SELECT export_id, month, opens FROM filled JOIN span USING (export_id) WHERE month > lo AND month < hi
  QUALIFY count(*) OVER (PARTITION BY export_id) >= 6
), levels AS (
  SELECT *, median(opens) OVER (PARTITION BY export_id) AS usual FROM full_months
), seasons AS (
  SELECT month, CASE WHEN count(*) >= 5 THEN median(opens / usual) ELSE 1 END AS season
  FROM levels WHERE usual > 0 GROUP BY month
), placed AS (
  SELECT export_id, month, opens, usual * coalesce(season, 1) AS expected FROM levels LEFT JOIN seasons USING (month)
), judged AS (
  SELECT *, (opens - expected)
            / greatest(1, sqrt(expected), 1.4826 * median(abs(opens - expected)) OVER (PARTITION BY export_id)) AS deviation
  FROM placed
)
SELECT export_id, month, opens, expected, deviation, abs(deviation) > 3 AS unusual FROM judged
