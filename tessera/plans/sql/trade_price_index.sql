WITH items AS (
  SELECT lower(regexp_replace(country_or_area, '^\s+|\s+$', '', 'g')) AS country, flow, CAST(year AS INT) AS year, comm_code, quantity_name,
         sum(TRY_CAST(trade_usd AS DOUBLE)) AS v, sum(TRY_CAST(quantity AS DOUBLE)) AS q
  FROM trade_records
  WHERE comm_code <> 'TOTAL' AND regexp_full_match(year, '[0-9]{4}')
    AND regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+') AND TRY_CAST(trade_usd AS DOUBLE) > 0
    AND regexp_full_match(quantity, '-?[0-9]*\.?[0-9]+') AND TRY_CAST(quantity AS DOUBLE) > 0
  GROUP BY ALL
), years AS (
  SELECT now.country, now.flow, now.year, count(old.q) AS items,
         sqrt(sum(now.v / now.q * old.q) / sum(CASE WHEN now.q > 0 THEN old.v END) * sum(CASE WHEN old.q > 0 THEN now.v END) / sum(old.v / old.q * now.q)) AS link
  FROM items now LEFT JOIN items old
    ON old.country = now.country AND old.flow = now.flow AND old.comm_code = now.comm_code AND old.quantity_name = now.quantity_name AND old.year = now.year - 1
  GROUP BY ALL
), runs AS (
  SELECT *, count(*) FILTER (link IS NULL) OVER (PARTITION BY country, flow ORDER BY year) AS run FROM years
)
SELECT country, flow, year, items, link, 100 * exp(sum(coalesce(ln(link), 0)) OVER (PARTITION BY country, flow, run ORDER BY year)) AS price_index
FROM runs
