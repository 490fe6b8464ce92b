SELECT day, count(*) AS readings, avg(CASE WHEN temp IS NOT NULL AND NOT isnan(temp) THEN temp END) AS avg_temp, count(*) FILTER (WHERE area > 0) AS fires, sum(area) AS burned_area FROM fire_readings GROUP BY day
