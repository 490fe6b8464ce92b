SELECT country_or_area, flow, count(DISTINCT comm_code) AS commodities, count(*) AS records FROM trade_records WHERE coalesce(year <> 'year', true) AND comm_code <> 'TOTAL' GROUP BY 1, 2
