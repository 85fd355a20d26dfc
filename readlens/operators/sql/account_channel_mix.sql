SELECT account, email_opens, portal_opens, other_opens,
       CASE WHEN t > 0 THEN CAST(email_opens AS DOUBLE) / t END AS email_share,
       CASE WHEN t > 0 THEN CAST(portal_opens AS DOUBLE) / t END AS portal_share
FROM (
  SELECT a.account,
         count(o.row_no) FILTER (WHERE o.event_source = 'email') AS email_opens,
         count(o.row_no) FILTER (WHERE o.event_source IN ('my quillmark', 'myquillmark', 'portal')) AS portal_opens,
         count(o.row_no) FILTER (WHERE o.event_source IS NULL
                                   OR o.event_source NOT IN ('email', 'my quillmark', 'myquillmark', 'portal'))
           AS other_opens,
         count(o.row_no) AS t
  FROM account_of a LEFT JOIN opens o USING (export_id)
  GROUP BY a.account
)
