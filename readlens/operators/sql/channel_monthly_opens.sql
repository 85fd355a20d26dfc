SELECT export_id, month,
       CASE WHEN event_source = 'email' THEN 'email'
            WHEN event_source IN ('my quillmark', 'myquillmark', 'portal') THEN 'portal' ELSE 'other' END AS channel,
       count(*) AS opens
FROM opens GROUP BY ALL
