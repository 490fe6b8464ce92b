WITH c AS (SELECT country_or_area, count(*) AS n, lower(regexp_replace(country_or_area, '^\s+|\s+$', '', 'g')) AS norm FROM trade_records WHERE coalesce(year <> 'year', true) GROUP BY country_or_area) SELECT country_or_area AS variant, n, first(country_or_area ORDER BY n DESC, country_or_area) OVER (PARTITION BY norm) AS canonical, count(*) OVER (PARTITION BY norm) AS variants FROM c
