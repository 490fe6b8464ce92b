SELECT reading_id, x, y, month, day, ffmc, dmc, dc, isi, temp, rh, wind, rain, area, loaded_at FROM fire_readings WHERE month IN ('jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec') AND temp IS NOT NULL AND NOT isnan(temp) AND wind IS NOT NULL QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at) = 1
