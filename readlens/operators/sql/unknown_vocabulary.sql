SELECT export_id, 'action' AS field, event_action AS value, count(*) AS n
FROM tagged WHERE export_id IN (SELECT export_id FROM ok_exports) AND (step IS NULL OR step = 'auth')
  AND NOT coalesce(event_action IN ('initial_open', 'click', 'downloadproduct', 'login'), false)
GROUP BY ALL
UNION ALL
SELECT export_id, 'source', event_source, count(*)
FROM tagged WHERE export_id IN (SELECT export_id FROM ok_exports) AND (step IS NULL OR step = 'auth')
  AND NOT coalesce(event_source IN ('email', 'my quillmark', 'myquillmark', 'portal', 'login.quillmark.example'), false)
GROUP BY ALL
