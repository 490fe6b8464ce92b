SELECT x, y, month, max(CASE WHEN isnan(temp) THEN NULL ELSE temp END) AS max_temp, max(CASE WHEN isnan(wind) THEN NULL ELSE wind END) AS max_wind FROM fire_readings GROUP BY x, y, month UNION ALL SELECT x, y, 'anual' AS month, max(CASE WHEN isnan(temp) THEN NULL ELSE temp END) AS max_temp, max(CASE WHEN isnan(wind) THEN NULL ELSE wind END) AS max_wind FROM fire_readings GROUP BY x, y
