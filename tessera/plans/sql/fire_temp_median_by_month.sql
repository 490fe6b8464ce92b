SELECT month, count(*) AS n, median(temp) AS median_temp FROM fire_readings WHERE temp IS NOT NULL AND NOT isnan(temp) GROUP BY month
