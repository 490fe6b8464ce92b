WITH f AS (
  SELECT source_file, loaded_at, min(loaded_at) OVER (PARTITION BY source_file) AS first_loaded FROM trade_records
), d AS (
  SELECT source_file, first_loaded, CAST(ceil((epoch_us(loaded_at) - epoch_us(first_loaded)) / 86400000000.0) AS INT) AS days_late, count(*) AS lines
  FROM f WHERE loaded_at > first_loaded + INTERVAL 24 HOURS GROUP BY ALL
)
SELECT source_file, days_late, first_loaded, lines,
  CAST((SELECT coalesce(sum(o.lines), 0) FROM d o WHERE o.source_file = d.source_file AND o.days_late > d.days_late) AS BIGINT) AS still_late
FROM d
