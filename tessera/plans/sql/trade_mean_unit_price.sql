WITH r AS (SELECT year, category, quantity_name, CASE WHEN coalesce(regexp_full_match(trade_usd, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false) THEN TRY_CAST(regexp_replace(trade_usd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v, CASE WHEN quantity IS NULL OR quantity = '' THEN 0.0 ELSE CASE WHEN coalesce(regexp_full_match(quantity, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false) THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END END AS q FROM trade_records WHERE flow = 'Export' AND country_or_area = 'Brazil' AND category IS NOT NULL) SELECT year, category, quantity_name, avg(CASE WHEN q <> 0 THEN v / q WHEN isnan(v) OR v = 0 THEN 'nan'::DOUBLE WHEN v > 0 THEN 'inf'::DOUBLE ELSE '-inf'::DOUBLE END) AS avg_unit_price FROM r WHERE v IS NOT NULL AND q IS NOT NULL GROUP BY 1, 2, 3
