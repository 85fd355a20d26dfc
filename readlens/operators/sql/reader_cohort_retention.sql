, rm AS (SELECT DISTINCT export_id, contact_name, month FROM opens),
first_m AS (SELECT export_id, contact_name, min(month) AS cohort_month FROM rm GROUP BY ALL),
sizes AS (SELECT export_id, cohort_month, count(*) AS cohort_size FROM first_m GROUP BY ALL)
SELECT f.export_id, f.cohort_month, CAST(date_diff('month', f.cohort_month, r.month) AS INT) AS months_since,
       count(*) AS active_readers, any_value(s.cohort_size) AS cohort_size
FROM rm r JOIN first_m f USING (export_id, contact_name) JOIN sizes s USING (export_id, cohort_month)
GROUP BY f.export_id, f.cohort_month, date_diff('month', f.cohort_month, r.month)
