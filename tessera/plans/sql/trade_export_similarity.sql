WITH e AS (
  SELECT year, lower(regexp_replace(country_or_area, '^\s+|\s+$', '', 'g')) AS country, comm_code, sum(CAST(trade_usd AS DOUBLE)) AS export_usd
  FROM trade_records
  WHERE flow = 'Export' AND comm_code <> 'TOTAL' AND regexp_full_match(trade_usd, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trade_usd AS DOUBLE) > 0
  GROUP BY ALL
), shares AS (SELECT *, export_usd / sum(export_usd) OVER (PARTITION BY year, country) AS share FROM e)
SELECT a.year, a.country AS country_a, b.country AS country_b, count(*) AS common, sum(least(a.share, b.share)) AS similarity
FROM shares a JOIN shares b ON a.year = b.year AND a.comm_code = b.comm_code AND a.country < b.country
GROUP BY ALL
