WITH t AS (SELECT country_or_area, flow, CAST(year AS INT) AS year, sum(CASE WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(trade_usd AS DOUBLE) END) AS total_usd FROM trade_records WHERE comm_code <> 'TOTAL' AND regexp_full_match(year, '[0-9]{4}') AND coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) GROUP BY 1, 2, 3) SELECT a.country_or_area, a.flow, a.year, a.total_usd, b.total_usd AS prev_usd, CASE WHEN b.total_usd IS NOT NULL AND b.total_usd <> 0 THEN (a.total_usd - b.total_usd) / b.total_usd END AS growth FROM t a LEFT JOIN t b ON a.country_or_area = b.country_or_area AND a.flow = b.flow AND b.year = a.year - 1
