SELECT export_id, entry_point, count(DISTINCT run_id) AS n_requests,
       arg_max(run_id, (requested_at, run_id)) AS latest_run_id, max(requested_at) AS latest_requested_at,
       arg_max_null(account_input, (requested_at, run_id)) AS account_input,
       arg_max_null(output_path, (requested_at, run_id)) AS output_path
FROM report_runs GROUP BY export_id, entry_point
