WITH c AS (SELECT year, country_or_area, sum(CASE WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(trade_usd AS DOUBLE) END) AS export_usd FROM trade_records WHERE flow = 'Export' AND comm_code <> 'TOTAL' AND coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) GROUP BY 1, 2) SELECT year, country_or_area, export_usd, CAST(rank() OVER (PARTITION BY year ORDER BY export_usd DESC) AS INT) AS rank FROM c QUALIFY rank <= 10
