SELECT country_or_area, year, comm_code, commodity, flow, trade_usd, weight_kg, quantity_name, quantity, category, source_file, loaded_at, count(*) AS copies FROM trade_records GROUP BY ALL
