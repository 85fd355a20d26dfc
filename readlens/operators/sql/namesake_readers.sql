SELECT export_id, contact_name, count(DISTINCT contact_email) AS n_emails,
       list_sort(list(DISTINCT contact_email)) AS emails, count(*) AS n_rows
FROM clean_events GROUP BY export_id, contact_name HAVING count(DISTINCT contact_email) >= 2
