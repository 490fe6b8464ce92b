WITH r AS (SELECT country_or_area, year, flow, CASE WHEN coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) THEN CAST(trade_usd AS DOUBLE) END AS v FROM trade_records WHERE comm_code <> 'TOTAL' AND coalesce(regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+'), false) AND flow IN ('Export', 'Import')) SELECT country_or_area, year, coalesce(sum(v) FILTER (WHERE flow = 'Export'), 0.0) AS export_usd, coalesce(sum(v) FILTER (WHERE flow = 'Import'), 0.0) AS import_usd, coalesce(sum(v) FILTER (WHERE flow = 'Export'), 0.0) - coalesce(sum(v) FILTER (WHERE flow = 'Import'), 0.0) AS balance FROM r GROUP BY 1, 2
