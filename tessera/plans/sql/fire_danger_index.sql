WITH once AS (
  SELECT reading_id, any_value(dmc) AS p, any_value(dc) AS d, any_value(isi) AS r FROM fire_readings GROUP BY reading_id
), buildup AS (
  SELECT reading_id, r, CASE
    WHEN NOT (isfinite(p) AND isfinite(d) AND isfinite(r) AND p >= 0 AND d >= 0 AND r >= 0) OR p IS NULL OR d IS NULL OR r IS NULL THEN NULL
    WHEN p = 0 THEN 0
    WHEN p <= 0.4 * d THEN 0.8 * p * d / (p + 0.4 * d)
    ELSE greatest(0, p - (1 - 0.8 * d / (p + 0.4 * d)) * (0.92 + pow(0.0114 * p, 1.7))) END AS bui
  FROM once
), moved AS (
  SELECT reading_id, bui, 0.1 * r * CASE WHEN bui <= 80 THEN 0.626 * pow(bui, 0.809) + 2 ELSE 1000 / (25 + 108.64 * exp(-0.023 * bui)) END AS b
  FROM buildup
), indexed AS (
  SELECT reading_id, bui, CASE WHEN bui IS NULL THEN NULL WHEN b > 1 THEN exp(2.72 * pow(0.434 * ln(greatest(b, 1)), 0.647)) ELSE b END AS fwi FROM moved
)
SELECT reading_id, bui, fwi, 0.0272 * pow(fwi, 1.77) AS severity FROM indexed
