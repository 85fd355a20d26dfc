SELECT export_id, detected_account, filename_account, account FROM account_of
