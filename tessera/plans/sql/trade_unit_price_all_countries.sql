WITH pr AS (SELECT *, CASE WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(trade_usd AS DOUBLE) END AS v, CASE WHEN coalesce(regexp_full_match(quantity, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(quantity AS DOUBLE) END AS q FROM trade_records WHERE coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) AND coalesce(regexp_full_match(quantity, '-?[0-9]*\.?[0-9]+'), false) AND CASE WHEN coalesce(regexp_full_match(quantity, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(quantity AS DOUBLE) END > 0) SELECT country_or_area, flow, year, category, quantity_name, count(*) AS records, avg(v / q) AS avg_unit_price FROM pr WHERE category IS NOT NULL GROUP BY 1, 2, 3, 4, 5
