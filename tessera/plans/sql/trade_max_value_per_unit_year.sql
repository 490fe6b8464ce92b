SELECT quantity_name, year, max(CASE WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(trade_usd AS DOUBLE) END) AS max_trade_usd FROM trade_records WHERE coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) GROUP BY 1, 2
