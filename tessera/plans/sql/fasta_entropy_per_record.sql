WITH rec AS (SELECT *, CAST(sum(CASE WHEN starts_with(value, '>') THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) AS INT) AS record_no FROM fasta_lines), body AS (SELECT file_name, record_no, line_no, regexp_replace(value, '[ ' || chr(9) || chr(13) || chr(10) || ']', '', 'g') AS s FROM rec WHERE record_no > 0 AND NOT starts_with(value, '>')), c AS (SELECT file_name, record_no, b, count(*) AS n FROM (SELECT file_name, record_no, unnest(regexp_extract_all(upper(s), '.')) AS b FROM body) GROUP BY 1, 2, 3) SELECT file_name, record_no, CAST(sum(n) AS BIGINT) AS symbols, greatest(0.0, -sum((n / t) * log2(n / t))) AS entropy FROM (SELECT *, sum(n) OVER (PARTITION BY file_name, record_no) AS t FROM c) GROUP BY 1, 2
