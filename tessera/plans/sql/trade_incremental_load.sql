SELECT country_or_area, CAST(year AS INT) AS year, comm_code, commodity, flow, CASE WHEN coalesce(regexp_full_match(trade_usd, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false) THEN TRY_CAST(regexp_replace(trade_usd, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS trade_usd, CASE WHEN coalesce(regexp_full_match(weight_kg, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false) THEN TRY_CAST(regexp_replace(weight_kg, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS weight_kg, quantity_name, CASE WHEN coalesce(regexp_full_match(quantity, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false) THEN TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS quantity, category, source_file, loaded_at FROM trade_records WHERE coalesce(year <> 'year', true) AND coalesce(regexp_full_match(year, '[0-9]{4}'), false) AND coalesce(regexp_full_match(trade_usd, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'), false)
