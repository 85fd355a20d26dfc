SELECT v.export_id, v.value, v.n
FROM account_values v JOIN detected d USING (export_id)
WHERE v.value <> d.detected_account
