SELECT country_or_area, flow, year, count(*) AS n FROM trade_records WHERE coalesce(year <> 'year', true) GROUP BY 1, 2, 3
