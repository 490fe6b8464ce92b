WITH d AS (SELECT DISTINCT * FROM temp_partials WHERE total IS NOT NULL) SELECT month, sum(total) AS total, CAST(sum(n) AS BIGINT) AS n, CASE WHEN sum(n) <> 0 THEN sum(total) / sum(n) END AS mean FROM d GROUP BY month
