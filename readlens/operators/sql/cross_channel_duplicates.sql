SELECT export_id, row_no AS dropped_row_no, kept_row_no, kept_source, event_source AS dropped_source
FROM classified WHERE reason = 'duplicate' AND kept_source IS DISTINCT FROM event_source
