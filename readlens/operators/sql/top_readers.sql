SELECT export_id, rank, contact_name, email_opens, portal_opens, total FROM reader_list WHERE rank <= 10
