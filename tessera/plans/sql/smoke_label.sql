SELECT 'Big Data eh legal' AS label, CAST(10 AS INT) AS marker FROM (SELECT count(*) AS c FROM text_lines) WHERE c > 0
