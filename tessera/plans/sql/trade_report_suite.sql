SELECT 'ex1' AS report, coalesce(country, '') AS key1, '' AS key2, '' AS key3, CAST(n AS DOUBLE) AS value, NULL AS comm_code
FROM (SELECT country_or_area AS country, count(*) AS n FROM trade_records WHERE coalesce(year <> 'year', true) AND country_or_area = 'Brazil' GROUP BY 1)
UNION ALL
SELECT 'ex2' AS report, coalesce(year, '') AS key1, '' AS key2, '' AS key3, CAST(n AS DOUBLE) AS value, NULL AS comm_code
FROM (SELECT year, count(*) AS n FROM trade_records WHERE coalesce(year <> 'year', true) GROUP BY year)
UNION ALL
SELECT 'exe3' AS report, coalesce(flow, '') AS key1, '' AS key2, '' AS key3, CAST(quantity AS DOUBLE) AS value, comm_code AS comm_code
FROM (WITH r AS (SELECT flow, CASE WHEN coalesce(regexp_full_match(quantity, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(quantity AS DOUBLE) END AS quantity, comm_code FROM trade_records WHERE year = '2016') SELECT flow, quantity, comm_code FROM r WHERE quantity IS NOT NULL QUALIFY row_number() OVER (PARTITION BY flow ORDER BY quantity DESC, comm_code) = 1)
UNION ALL
SELECT 'exe4' AS report, coalesce(year, '') AS key1, '' AS key2, '' AS key3, CAST(avg_trade_usd AS DOUBLE) AS value, NULL AS comm_code
FROM (SELECT year, avg(CASE WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(trade_usd AS DOUBLE) END) AS avg_trade_usd FROM trade_records WHERE coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) GROUP BY year)
UNION ALL
SELECT 'exe5' AS report, coalesce(year, '') AS key1, coalesce(category, '') AS key2, coalesce(quantity_name, '') AS key3, CAST(avg_unit_price AS DOUBLE) AS value, NULL AS comm_code
FROM (WITH r AS (SELECT year, category, quantity_name, CASE WHEN coalesce(regexp_full_match(trade_usd, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false) THEN TRY_CAST(regexp_replace(trade_usd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v, CASE WHEN quantity IS NULL OR quantity = '' THEN 0.0 ELSE CASE WHEN coalesce(regexp_full_match(quantity, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false) THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS q FROM trade_records WHERE flow = 'Export' AND country_or_area = 'Brazil' AND category IS NOT NULL) SELECT year, category, quantity_name, avg(CASE WHEN q <> 0 THEN v / q WHEN isnan(v) OR v = 0 THEN 'nan'::DOUBLE WHEN v > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END) AS avg_unit_price FROM r WHERE v IS NOT NULL AND q IS NOT NULL GROUP BY 1, 2, 3)
UNION ALL
SELECT 'exe5_skip' AS report, coalesce(year, '') AS key1, coalesce(category, '') AS key2, coalesce(quantity_name, '') AS key3, CAST(avg_unit_price AS DOUBLE) AS value, NULL AS comm_code
FROM (WITH r AS (SELECT year, category, quantity_name, CASE WHEN coalesce(regexp_full_match(trade_usd, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false) THEN TRY_CAST(regexp_replace(trade_usd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v, CASE WHEN quantity IS NULL OR quantity = '' THEN 0.0 ELSE CASE WHEN coalesce(regexp_full_match(quantity, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false) THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS q FROM trade_records WHERE flow = 'Export' AND country_or_area = 'Brazil' AND category IS NOT NULL) SELECT year, category, quantity_name, avg(CASE WHEN q <> 0 THEN v / q WHEN isnan(v) OR v = 0 THEN 'nan'::DOUBLE WHEN v > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END) AS avg_unit_price FROM r WHERE v IS NOT NULL AND q <> 0 GROUP BY 1, 2, 3)
UNION ALL
SELECT 'exe6' AS report, coalesce(quantity_name, '') AS key1, coalesce(year, '') AS key2, '' AS key3, CAST(max_trade_usd AS DOUBLE) AS value, NULL AS comm_code
FROM (SELECT quantity_name, year, max(CASE WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(trade_usd AS DOUBLE) END) AS max_trade_usd FROM trade_records WHERE coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) GROUP BY 1, 2)
UNION ALL
SELECT 'exe7' AS report, coalesce(flow, '') AS key1, coalesce(year, '') AS key2, '' AS key3, CAST(n AS DOUBLE) AS value, NULL AS comm_code
FROM (SELECT flow, year, count(*) AS n FROM trade_records WHERE coalesce(year <> 'year', true) GROUP BY 1, 2)
