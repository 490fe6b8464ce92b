SELECT month, count(*) AS n, CASE WHEN count(*) >= 2 AND var_pop(temp) > 0 AND var_pop(area) > 0 THEN corr(temp, area) END AS correlation FROM fire_readings WHERE temp IS NOT NULL AND NOT isnan(temp) GROUP BY month
