SELECT x, y, count(*) AS readings, count(*) FILTER (WHERE area > 0) AS fires, sum(area) AS total_area, max(area) AS max_area, avg(CASE WHEN temp IS NOT NULL AND NOT isnan(temp) THEN temp END) AS avg_temp FROM fire_readings GROUP BY 1, 2
