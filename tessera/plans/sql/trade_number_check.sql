SELECT field, kind, count(*) AS n FROM (SELECT 'trade_usd' AS field, CASE WHEN trade_usd IS NULL THEN 'null' WHEN trade_usd = '' THEN 'blank' WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN 'plain' WHEN coalesce(regexp_full_match(trade_usd, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false) THEN 'other_number' ELSE 'bad' END AS kind FROM trade_records WHERE coalesce(year <> 'year', true) UNION ALL SELECT 'weight_kg' AS field, CASE WHEN weight_kg IS NULL THEN 'null' WHEN weight_kg = '' THEN 'blank' WHEN coalesce(regexp_full_match(weight_kg, '-?[0-9]*\.?[0-9]+'), false) THEN 'plain' WHEN coalesce(regexp_full_match(weight_kg, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false) THEN 'other_number' ELSE 'bad' END AS kind FROM trade_records WHERE coalesce(year <> 'year', true) UNION ALL SELECT 'quantity' AS field, CASE WHEN quantity IS NULL THEN 'null' WHEN quantity = '' THEN 'blank' WHEN coalesce(regexp_full_match(quantity, '-?[0-9]*\.?[0-9]+'), false) THEN 'plain' WHEN coalesce(regexp_full_match(quantity, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false) THEN 'other_number' ELSE 'bad' END AS kind FROM trade_records WHERE coalesce(year <> 'year', true)) GROUP BY 1, 2
