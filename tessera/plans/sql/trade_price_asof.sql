WITH records AS (
  SELECT *, CASE WHEN regexp_full_match(trade_usd, '-?[0-9]*\.?[0-9]+') AND regexp_full_match(quantity, '-?[0-9]*\.?[0-9]+')
                 AND TRY_CAST(quantity AS DOUBLE) > 0 THEN TRY_CAST(trade_usd AS DOUBLE) / TRY_CAST(quantity AS DOUBLE) END AS price
  FROM trade_records WHERE year <> 'year'
), prices AS (
  SELECT comm_code, quantity_name, loaded_at, min(price) AS price FROM records WHERE price IS NOT NULL GROUP BY ALL
)
SELECT r.country_or_area, r.year, r.comm_code, r.flow, r.quantity_name, r.source_file, r.loaded_at, r.price,
       p.price AS last_price, p.loaded_at AS last_loaded_at
FROM records r ASOF LEFT JOIN prices p
  ON r.comm_code = p.comm_code AND r.quantity_name = p.quantity_name AND r.loaded_at > p.loaded_at
