SELECT store_appid AS app_id,
       arg_max_null(pc_minimum, (pc_minimum IS NOT NULL, pc_minimum, pc_recommended IS NOT NULL, pc_recommended)) AS pc_minimum,
       arg_max_null(pc_recommended, (pc_minimum IS NOT NULL, pc_minimum, pc_recommended IS NOT NULL, pc_recommended)) AS pc_recommended,
       arg_max_null(mac_requirements, (pc_minimum IS NOT NULL, pc_minimum, pc_recommended IS NOT NULL, pc_recommended, mac_requirements IS NOT NULL, mac_requirements, linux_requirements IS NOT NULL, linux_requirements)) AS mac_requirements,
       arg_max_null(linux_requirements, (pc_minimum IS NOT NULL, pc_minimum, pc_recommended IS NOT NULL, pc_recommended, mac_requirements IS NOT NULL, mac_requirements, linux_requirements IS NOT NULL, linux_requirements)) AS linux_requirements
FROM (SELECT DISTINCT * FROM game_requirements)
GROUP BY store_appid
