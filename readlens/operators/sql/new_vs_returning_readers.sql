, rm AS (SELECT DISTINCT export_id, contact_name, month FROM opens),
first_m AS (SELECT export_id, contact_name, min(month) AS first_month FROM rm GROUP BY ALL)
SELECT export_id, month, count(*) AS readers,
       count(*) FILTER (WHERE month = first_month) AS new_readers,
       count(*) FILTER (WHERE month <> first_month) AS returning_readers
FROM rm JOIN first_m USING (export_id, contact_name)
GROUP BY export_id, month
