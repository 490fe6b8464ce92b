SELECT country_or_area, flow, year, sum(CASE WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(trade_usd AS DOUBLE) END) AS total_usd, count(*) AS records FROM trade_records WHERE comm_code <> 'TOTAL' AND coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) GROUP BY 1, 2, 3
