SELECT account, rank, label, opens FROM (
  SELECT a.account, o.report_title AS label, count(*) AS opens,
         CAST(row_number() OVER (PARTITION BY a.account ORDER BY count(*) DESC, o.report_title) AS INT) AS rank
  FROM opens o JOIN account_of a USING (export_id)
  WHERE o.event_source = 'email'
  GROUP BY a.account, o.report_title
) WHERE rank <= 5
