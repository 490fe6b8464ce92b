SELECT reading_id, CASE WHEN NOT coalesce(month IN ('jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'), false) THEN 'bad_month' WHEN temp IS NULL OR isnan(temp) THEN 'bad_temp' ELSE 'bad_wind' END AS reason FROM (SELECT * FROM fire_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY loaded_at) = 1) WHERE NOT coalesce(month IN ('jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'), false) OR temp IS NULL OR isnan(temp) OR wind IS NULL
