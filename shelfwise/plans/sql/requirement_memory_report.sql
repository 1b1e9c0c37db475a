SELECT CASE WHEN m IS NULL OR m = '' THEN NULL
            WHEN upper(regexp_extract(pc_minimum, '(?i)([0-9]+) *(GB|MB) +RAM', 2)) = 'MB'
            THEN CAST(m AS DOUBLE) / 1024 ELSE CAST(m AS DOUBLE) END AS min_ram_gb,
       COUNT(*) AS game_count, AVG(success_metric) AS avg_success
FROM (SELECT f.success_metric, r.pc_minimum, regexp_extract(r.pc_minimum, '(?i)([0-9]+) *(GB|MB) +RAM', 1) AS m
      FROM current_features f LEFT JOIN requirements_one r USING (app_id))
GROUP BY 1
