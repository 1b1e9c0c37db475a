SELECT app_id, CAST(CASE WHEN platforms IS NOT NULL THEN len(string_split(platforms, ';')) END AS INTEGER) AS num_platforms
FROM current_features
