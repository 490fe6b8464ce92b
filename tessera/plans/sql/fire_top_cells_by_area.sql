WITH c AS (SELECT x, y, sum(area) AS total_area FROM fire_readings GROUP BY 1, 2) SELECT x, y, total_area, CAST(rank() OVER (ORDER BY total_area DESC) AS INT) AS rank FROM c QUALIFY rank <= 10
