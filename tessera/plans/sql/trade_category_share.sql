WITH g AS (SELECT country_or_area, flow, year, category, sum(CASE WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(trade_usd AS DOUBLE) END) AS category_usd FROM trade_records WHERE comm_code <> 'TOTAL' AND category IS NOT NULL AND coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) GROUP BY 1, 2, 3, 4) SELECT *, CASE WHEN sum(category_usd) OVER w <> 0 THEN category_usd / sum(category_usd) OVER w END AS share FROM g WINDOW w AS (PARTITION BY country_or_area, flow, year)
