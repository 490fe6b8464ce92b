WITH r AS (SELECT flow, CASE WHEN coalesce(regexp_full_match(quantity, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(quantity AS DOUBLE) END AS quantity, comm_code FROM trade_records WHERE year = '2016') SELECT flow, quantity, comm_code FROM r WHERE quantity IS NOT NULL QUALIFY row_number() OVER (PARTITION BY flow ORDER BY quantity DESC, comm_code) = 1
