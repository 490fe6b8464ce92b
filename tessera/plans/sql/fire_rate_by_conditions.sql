SELECT CAST(floor(temp / 5) * 5 AS INT) AS temp_band, CAST(floor(wind / 2) * 2 AS INT) AS wind_band, count(*) AS readings, count(*) FILTER (WHERE area > 0) AS fires, count(*) FILTER (WHERE area > 0) / count(*) AS fire_rate FROM fire_readings WHERE temp IS NOT NULL AND NOT isnan(temp) AND wind IS NOT NULL GROUP BY 1, 2
