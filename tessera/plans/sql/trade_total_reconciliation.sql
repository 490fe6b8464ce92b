WITH r AS (SELECT country_or_area, flow, year, comm_code, CASE WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(trade_usd AS DOUBLE) END AS v FROM trade_records WHERE coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false)), g AS (SELECT country_or_area, flow, year, sum(v) FILTER (WHERE comm_code = 'TOTAL') AS total_row_usd, sum(v) FILTER (WHERE comm_code <> 'TOTAL') AS detail_usd FROM r GROUP BY 1, 2, 3) SELECT *, total_row_usd - detail_usd AS difference FROM g
