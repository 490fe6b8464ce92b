SELECT month, day, count(*) AS readings, count(*) FILTER (WHERE area > 0) AS fires FROM fire_readings GROUP BY 1, 2
