WITH o AS (
  SELECT DISTINCT reading_id, x, y, month, day, ffmc + 0 AS ffmc, dmc + 0 AS dmc, dc + 0 AS dc, isi + 0 AS isi, temp + 0 AS temp, rh, wind + 0 AS wind, rain + 0 AS rain, area + 0 AS area
  FROM fire_readings
), g AS (
  SELECT reading_id, min(reading_id) OVER w AS original_id, count(*) OVER w AS readings FROM o
  WINDOW w AS (PARTITION BY x, y, month, day, ffmc, dmc, dc, isi, temp, rh, wind, rain, area)
)
SELECT * FROM g WHERE readings > 1
