SELECT export_id, row_no, reason, CASE WHEN reason = 'duplicate' THEN kept_row_no END AS kept_row_no
FROM classified WHERE reason IS NOT NULL
