WITH once AS (SELECT reading_id, any_value(x) AS x, any_value(y) AS y, any_value(area) AS area FROM fire_readings GROUP BY reading_id),
cells AS (SELECT x, y, coalesce(sum(area), 0) AS total_area FROM once GROUP BY x, y),
park AS (SELECT count(*) AS n, avg(total_area) AS m, stddev_pop(total_area) AS s FROM cells),
around AS (
  SELECT a.x, a.y, a.total_area, count(*) AS w, sum(b.total_area) AS local_area
  FROM cells a JOIN cells b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
  GROUP BY ALL
)
SELECT x, y, total_area, CAST(w AS INT) AS neighbourhood,
  CASE WHEN n > 1 AND w < n AND s > 0 THEN (local_area - w * m) / (s * sqrt((n * w - w * w) / (n - 1))) END AS z
FROM around, park
