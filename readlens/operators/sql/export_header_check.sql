SELECT export_id, status, renamed, missing FROM header_check
