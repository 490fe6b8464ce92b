WITH c AS (SELECT year, flow, comm_code, sum(CASE WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(trade_usd AS DOUBLE) END) AS total_usd FROM trade_records WHERE comm_code <> 'TOTAL' AND year <> 'year' AND coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) GROUP BY 1, 2, 3) SELECT year, flow, comm_code, total_usd, CAST(rank() OVER (PARTITION BY year, flow ORDER BY total_usd DESC) AS INT) AS rank FROM c QUALIFY rank <= 20
