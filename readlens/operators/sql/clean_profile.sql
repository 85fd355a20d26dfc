-- Header check and clean-profile events of the landed exports, in DuckDB SQL.
-- A WITH clause without its final SELECT: each query's own file continues it.
WITH ws AS (
  -- The 29 characters Python's str.strip() removes.
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
      || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
      || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
      || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
), aliases(alias, canonical) AS (
  VALUES ('contact name', 'Contact Name'), ('name', 'Contact Name'),
         ('contact email', 'Contact Email'), ('email', 'Contact Email'),
         ('eventsource', 'EventSource'), ('source', 'EventSource'), ('event source', 'EventSource'),
         ('eventaction', 'EventAction'), ('action', 'EventAction'), ('event action', 'EventAction'),
         ('eventdate', 'EventDate'), ('date', 'EventDate'), ('event date', 'EventDate'),
         ('report title', 'Report Title'), ('title', 'Report Title'), ('report', 'Report Title'),
         ('authors', 'Authors'), ('author', 'Authors'),
         ('leaf product', 'Leaf product'), ('product', 'Leaf product'), ('category', 'Leaf product'),
         ('account name', 'Account Name'), ('account', 'Account Name'), ('client name', 'Account Name'),
         ('client', 'Account Name')
), canonical(name, ord, required) AS (
  VALUES ('Contact Name', 1, true), ('Contact Email', 2, true), ('EventSource', 3, true),
         ('EventAction', 4, true), ('EventDate', 5, true), ('Report Title', 6, true),
         ('Authors', 7, true), ('Leaf product', 8, true), ('Account Name', 9, false)
), cells AS (
  SELECT u.export_id, u.pos, trim(u.cell, ws.chars) AS t
  FROM (SELECT export_id, unnest(header) AS cell, generate_subscripts(header, 1) AS pos FROM export_files) u, ws
), bound AS (
  SELECT c.export_id, c.pos, c.t,
         CASE WHEN a.canonical IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM cells c2 WHERE c2.export_id = c.export_id AND c2.t = a.canonical)
              THEN a.canonical ELSE c.t END AS b
  FROM cells c LEFT JOIN aliases a ON lower(c.t) = a.alias
), missing_names AS (
  SELECT f.export_id, list(k.name ORDER BY k.ord) AS missing
  FROM export_files f CROSS JOIN canonical k
  WHERE k.required AND NOT EXISTS (SELECT 1 FROM bound b WHERE b.export_id = f.export_id AND b.b = k.name)
  GROUP BY f.export_id
), ambiguous AS (
  SELECT DISTINCT export_id FROM bound WHERE b IN (SELECT name FROM canonical)
  GROUP BY export_id, b HAVING count(*) > 1
), renamed_cells AS (
  SELECT export_id, list(t ORDER BY pos) AS renamed FROM bound WHERE b <> t GROUP BY export_id
), header_check AS (
  SELECT f.export_id,
         CASE WHEN m.export_id IS NOT NULL THEN 'missing'
              WHEN f.export_id IN (SELECT export_id FROM ambiguous) THEN 'ambiguous'
              ELSE 'ok' END AS status,
         coalesce(r.renamed, []::VARCHAR[]) AS renamed,
         coalesce(m.missing, []::VARCHAR[]) AS missing
  FROM export_files f LEFT JOIN missing_names m USING (export_id) LEFT JOIN renamed_cells r USING (export_id)
), ok_exports AS (
  SELECT export_id FROM header_check WHERE status = 'ok'
), trimmed AS (
  SELECT r.export_id, r.row_no, r.loaded_at, r.event_date, r.account_name,
         (r.contact_name IS NULL AND r.contact_email IS NULL AND r.event_source IS NULL AND r.event_action IS NULL
          AND r.event_date IS NULL AND r.report_title IS NULL AND r.authors IS NULL AND r.leaf_product IS NULL
          AND r.account_name IS NULL) AS is_blank,
         trim(r.contact_name, ws.chars) AS contact_name, trim(r.contact_email, ws.chars) AS contact_email,
         trim(r.event_source, ws.chars) AS event_source, trim(r.event_action, ws.chars) AS event_action,
         trim(r.report_title, ws.chars) AS report_title, trim(r.authors, ws.chars) AS authors,
         trim(r.leaf_product, ws.chars) AS leaf_product
  FROM read_events r, ws
), scrubbed AS (
  SELECT export_id, row_no, loaded_at, event_date, account_name, is_blank,
         CASE WHEN contact_name IN ('', 'nan', 'NaN', 'NULL', 'none', 'None') THEN NULL ELSE contact_name END AS contact_name,
         CASE WHEN contact_email IN ('', 'nan', 'NaN', 'NULL', 'none', 'None') THEN NULL ELSE contact_email END AS contact_email,
         lower(CASE WHEN event_source IN ('', 'nan', 'NaN', 'NULL', 'none', 'None') THEN NULL ELSE event_source END) AS event_source,
         lower(CASE WHEN event_action IN ('', 'nan', 'NaN', 'NULL', 'none', 'None') THEN NULL ELSE event_action END) AS event_action,
         CASE WHEN report_title IN ('', 'nan', 'NaN', 'NULL', 'none', 'None') THEN NULL ELSE report_title END AS report_title,
         CASE WHEN authors IN ('', 'nan', 'NaN', 'NULL', 'none', 'None') THEN NULL ELSE authors END AS authors,
         CASE WHEN leaf_product IN ('', 'nan', 'NaN', 'NULL', 'none', 'None') THEN NULL ELSE leaf_product END AS leaf_product
  FROM trimmed
), parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(event_date, '(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?)?')
                   THEN try_cast(replace(event_date, 'T', ' ') AS TIMESTAMP)
              WHEN regexp_full_match(event_date, '(\d{2})/(\d{2})/(\d{4})( (\d{2}):(\d{2})(:(\d{2}))?)?')
                   THEN try_cast(
                          substr(event_date, 7, 4) || '-' || substr(event_date, 1, 2) || '-' || substr(event_date, 4, 2)
                          || CASE WHEN length(event_date) = 10 THEN ' 00:00:00'
                                  WHEN length(event_date) = 16 THEN substr(event_date, 11) || ':00'
                                  ELSE substr(event_date, 11) END
                          AS TIMESTAMP)
         END AS event_ts
  FROM scrubbed
), tagged AS (
  SELECT *, CAST(date_trunc('month', event_ts) AS DATE) AS month,
         CASE WHEN is_blank THEN 'blank'
              WHEN contact_name IS NULL OR contact_email IS NULL OR report_title IS NULL OR event_action IS NULL
                   OR event_date IS NULL THEN 'incomplete'
              WHEN event_ts IS NULL THEN 'bad_date'
              WHEN coalesce(event_action = 'login', false) OR coalesce(event_source = 'login.quillmark.example', false)
                   THEN 'auth'
         END AS step
  FROM parsed
), survivors AS (
  SELECT t.*,
         min(row_no) OVER (PARTITION BY export_id, contact_email, event_action, report_title, event_ts) AS kept_row_no,
         first(event_source ORDER BY row_no)
           OVER (PARTITION BY export_id, contact_email, event_action, report_title, event_ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS kept_source
  FROM tagged t WHERE step IS NULL AND export_id IN (SELECT export_id FROM ok_exports)
), classified AS (
  SELECT export_id, row_no, CASE WHEN row_no <> kept_row_no THEN 'duplicate' END AS reason, kept_row_no,
         event_source, kept_source
  FROM survivors
  UNION ALL
  SELECT export_id, row_no,
         CASE WHEN export_id IN (SELECT export_id FROM ok_exports) THEN step ELSE 'rejected_export' END,
         NULL, event_source, NULL
  FROM tagged WHERE step IS NOT NULL OR export_id NOT IN (SELECT export_id FROM ok_exports)
), clean_events AS (
  SELECT export_id, row_no, contact_name, contact_email, event_source, event_action, event_ts, report_title,
         authors, leaf_product, account_name, month
  FROM survivors WHERE row_no = kept_row_no
), opens AS (
  SELECT * FROM clean_events WHERE event_action = 'initial_open'
), kpi_counts AS (
  SELECT o.export_id, min(c.event_ts) AS date_min, max(c.event_ts) AS date_max,
         count(c.row_no) FILTER (WHERE c.event_action = 'initial_open') AS total_opens,
         count(DISTINCT c.contact_name) FILTER (WHERE c.event_action = 'initial_open') AS unique_readers,
         count(c.row_no) FILTER (WHERE c.event_action = 'click') AS total_clicks,
         count(c.row_no) FILTER (WHERE c.event_action = 'downloadproduct') AS total_downloads
  FROM ok_exports o LEFT JOIN clean_events c USING (export_id)
  GROUP BY o.export_id
), kpi_x AS (
  SELECT *, x * 8 + x * 2 AS y, (x * 8 - (x * 8 + x * 2)) + x * 2 AS e
  FROM (SELECT *, CAST(total_clicks AS DOUBLE) / total_opens * 100 AS x FROM kpi_counts)
), kpis AS (
  -- Click rate rounded to one decimal on the exact binary value, half to even.
  SELECT export_id, date_min, date_max, total_opens, unique_readers, total_clicks,
         CASE WHEN total_opens > 0 THEN
           (CASE WHEN y - floor(y) = 0.5 AND e > 0 THEN ceil(y)
                 WHEN y - floor(y) = 0.5 AND e < 0 THEN floor(y)
                 ELSE round_even(y, 0) END) / 10.0
         ELSE 0.0 END AS click_rate,
         total_downloads
  FROM kpi_x
), reader_counts AS (
  SELECT export_id, contact_name,
         count(*) FILTER (WHERE event_source = 'email') AS email_opens,
         count(*) FILTER (WHERE event_source IN ('my quillmark', 'myquillmark', 'portal')) AS portal_opens
  FROM opens GROUP BY export_id, contact_name
), reader_list AS (
  SELECT export_id, contact_name, email_opens, portal_opens, email_opens + portal_opens AS total,
         CAST(row_number() OVER (PARTITION BY export_id ORDER BY email_opens + portal_opens DESC, contact_name) AS INT)
           AS rank
  FROM reader_counts WHERE email_opens + portal_opens > 0
), account_values AS (
  SELECT export_id, trim(account_name, ws.chars) AS value, count(*) AS n
  FROM clean_events, ws
  WHERE account_name IS NOT NULL AND trim(account_name, ws.chars) <> ''
  GROUP BY ALL
), detected AS (
  SELECT export_id, value AS detected_account
  FROM (SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY n DESC, value) AS r FROM account_values)
  WHERE r = 1
), accounts AS (
  SELECT o.export_id, d.detected_account,
         regexp_extract(regexp_replace(regexp_extract(o.export_id, '[^/]*$'), '(.)\.[^.]*$', '\1'), '[^_]*$')
           AS filename_account
  FROM ok_exports o LEFT JOIN detected d USING (export_id)
), account_of AS (
  SELECT export_id, detected_account, filename_account, coalesce(detected_account, filename_account) AS account
  FROM accounts
), raw_eligible AS (
  SELECT export_id FROM export_files
  WHERE file_format = 'xlsx'
    AND list_has_all(header, ['Contact Name', 'Contact Email', 'EventAction', 'EventDate', 'Report Title',
                              'Authors', 'Leaf product'])
), raw_parsed AS (
  SELECT r.*,
         CASE WHEN regexp_full_match(event_date, '(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?)?')
                   THEN try_cast(replace(event_date, 'T', ' ') AS TIMESTAMP)
              WHEN regexp_full_match(event_date, '(\d{2})/(\d{2})/(\d{4})( (\d{2}):(\d{2})(:(\d{2}))?)?')
                   THEN try_cast(
                          substr(event_date, 7, 4) || '-' || substr(event_date, 1, 2) || '-' || substr(event_date, 4, 2)
                          || CASE WHEN length(event_date) = 10 THEN ' 00:00:00'
                                  WHEN length(event_date) = 16 THEN substr(event_date, 11) || ':00'
                                  ELSE substr(event_date, 11) END
                          AS TIMESTAMP)
         END AS event_ts
  FROM read_events r WHERE export_id IN (SELECT export_id FROM raw_eligible)
), raw_good AS (
  SELECT * FROM raw_parsed
  WHERE export_id NOT IN (SELECT export_id FROM raw_parsed WHERE event_date IS NOT NULL AND event_ts IS NULL)
), raw_events AS (
  SELECT export_id, row_no, contact_name, contact_email, event_source, event_action, event_ts, report_title,
         authors, leaf_product, account_name, CAST(date_trunc('month', event_ts) AS DATE) AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY export_id, contact_email, event_action, report_title, event_ts
                                     ORDER BY row_no) AS r FROM raw_good)
  WHERE r = 1
), raw_counts AS (
  SELECT export_id, min(event_ts) AS date_min, max(event_ts) AS date_max,
         count(*) FILTER (WHERE event_action = 'initial_open') AS total_opens,
         count(DISTINCT contact_name) AS unique_readers,
         count(*) FILTER (WHERE event_action = 'click') AS total_clicks,
         count(*) FILTER (WHERE event_action = 'DownloadProduct') AS total_downloads
  FROM raw_events GROUP BY export_id
), raw_x AS (
  SELECT *, x * 8 + x * 2 AS y, (x * 8 - (x * 8 + x * 2)) + x * 2 AS e
  FROM (SELECT *, CAST(total_clicks AS DOUBLE) / total_opens * 100 AS x FROM raw_counts)
), raw_kpis AS (
  SELECT export_id, date_min, date_max, total_opens, unique_readers, total_clicks,
         CASE WHEN total_opens > 0 THEN
           (CASE WHEN y - floor(y) = 0.5 AND e > 0 THEN ceil(y)
                 WHEN y - floor(y) = 0.5 AND e < 0 THEN floor(y)
                 ELSE round_even(y, 0) END) / 10.0
         ELSE 0.0 END AS click_rate,
         total_downloads
  FROM raw_x
), raw_opens AS (
  SELECT r.*, ws.chars FROM raw_events r, ws WHERE event_action = 'initial_open'
)
