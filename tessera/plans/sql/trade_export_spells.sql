WITH e AS (
  SELECT year, lower(regexp_replace(country_or_area, '^\s+|\s+$', '', 'g')) AS country, comm_code, sum(CAST(trade_usd AS DOUBLE)) AS export_usd
  FROM trade_records
  WHERE flow = 'Export' AND comm_code <> 'TOTAL' AND regexp_full_match(trade_usd, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trade_usd AS DOUBLE) > 0
  GROUP BY ALL
)
, r AS (
  SELECT *, CAST(year AS INT) AS y, CAST(year AS INT) - row_number() OVER (PARTITION BY country, comm_code ORDER BY year) AS run
  FROM e WHERE regexp_full_match(year, '[0-9]{4}')
)
SELECT country, comm_code, min(y) AS first_year, max(y) AS last_year, sum(export_usd) AS export_usd
FROM r GROUP BY country, comm_code, run
