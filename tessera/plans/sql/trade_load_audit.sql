WITH f AS (SELECT source_file, min(loaded_at) AS first_loaded FROM trade_records GROUP BY 1), d AS (SELECT source_file, count(*) AS dn FROM (SELECT DISTINCT country_or_area, year, comm_code, commodity, flow, trade_usd, weight_kg, quantity_name, quantity, category, source_file, loaded_at FROM trade_records) GROUP BY 1) SELECT t.source_file, count(*) AS lines, count(*) FILTER (WHERE year = 'year') AS header_lines, count(*) - any_value(d.dn) AS repeated_lines, count(*) FILTER (WHERE coalesce(year <> 'year', true) AND NOT coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false)) AS bad_trade_usd, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, count(*) FILTER (WHERE loaded_at > f.first_loaded + INTERVAL 24 HOUR) AS late_lines FROM trade_records t JOIN f USING (source_file) JOIN d USING (source_file) GROUP BY t.source_file
