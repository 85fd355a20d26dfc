SELECT export_id, lower(contact_email) AS email_lower, list_sort(list(DISTINCT contact_email)) AS variants,
       count(*) AS n_rows
FROM clean_events GROUP BY export_id, lower(contact_email) HAVING count(DISTINCT contact_email) >= 2
