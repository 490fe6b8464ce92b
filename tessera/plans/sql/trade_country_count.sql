SELECT country_or_area AS country, count(*) AS n FROM trade_records WHERE coalesce(year <> 'year', true) AND country_or_area = 'Brazil' GROUP BY 1
