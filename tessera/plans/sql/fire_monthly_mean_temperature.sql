SELECT month, avg(temp) AS avg_temp FROM fire_readings WHERE temp IS NOT NULL AND NOT isnan(temp) GROUP BY month
