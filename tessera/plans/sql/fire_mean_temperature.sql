SELECT 'media' AS label, avg(temp) AS avg_temp FROM fire_readings WHERE temp IS NOT NULL AND NOT isnan(temp) HAVING count(*) > 0
