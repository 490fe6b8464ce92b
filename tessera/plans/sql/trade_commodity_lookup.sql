WITH r AS (SELECT * FROM trade_records WHERE year IS DISTINCT FROM 'year'), v AS (
  SELECT comm_code, 'commodity' AS field, commodity AS value, count(*) AS n FROM r GROUP BY ALL
  UNION ALL SELECT comm_code, 'category', category, count(*) FROM r GROUP BY ALL
  UNION ALL SELECT comm_code, 'quantity_name', quantity_name, count(*) FROM r GROUP BY ALL
), u AS (
  SELECT comm_code, field, value FROM v WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY comm_code, field ORDER BY n DESC, value) = 1
)
SELECT r.comm_code,
  max((SELECT value FROM u WHERE u.comm_code = r.comm_code AND field = 'commodity')) AS commodity,
  max((SELECT value FROM u WHERE u.comm_code = r.comm_code AND field = 'category')) AS category,
  max((SELECT value FROM u WHERE u.comm_code = r.comm_code AND field = 'quantity_name')) AS quantity_name,
  count(DISTINCT commodity) AS descriptions, count(*) AS records
FROM r GROUP BY r.comm_code
