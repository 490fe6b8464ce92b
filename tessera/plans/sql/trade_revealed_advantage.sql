WITH e AS (
  SELECT year, lower(regexp_replace(country_or_area, '^\s+|\s+$', '', 'g')) AS country, comm_code, sum(CAST(trade_usd AS DOUBLE)) AS export_usd
  FROM trade_records
  WHERE flow = 'Export' AND comm_code <> 'TOTAL' AND regexp_full_match(trade_usd, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trade_usd AS DOUBLE) > 0
  GROUP BY ALL
)
SELECT year, country, comm_code, export_usd,
  (export_usd / sum(export_usd) OVER (PARTITION BY year, country))
  / (sum(export_usd) OVER (PARTITION BY year, comm_code) / sum(export_usd) OVER (PARTITION BY year)) AS advantage
FROM e
