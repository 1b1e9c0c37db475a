SELECT DISTINCT app_id, substr(md5('42:' || CAST(app_id AS VARCHAR)), 1, 4) >= 'cccd' AS is_test FROM features
