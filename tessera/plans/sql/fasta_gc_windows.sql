WITH rec AS (SELECT *, CAST(sum(CASE WHEN starts_with(value, '>') THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) AS INT) AS record_no FROM fasta_lines), body AS (SELECT file_name, record_no, line_no, regexp_replace(value, '[ ' || chr(9) || chr(13) || chr(10) || ']', '', 'g') AS s FROM rec WHERE record_no > 0 AND NOT starts_with(value, '>')), seq AS (SELECT file_name, record_no, upper(string_agg(s, '' ORDER BY line_no)) AS s FROM body GROUP BY 1, 2), w AS (SELECT file_name, record_no, st, substr(s, st + 1, 1000) AS p FROM (SELECT *, unnest(range(0, length(s), 1000)) AS st FROM seq WHERE length(s) > 0)) SELECT file_name, record_no, CAST(st AS BIGINT) AS start, CAST(length(p) AS INT) AS length, CAST(length(regexp_replace(p, '[^ACGT]', '', 'g')) AS INT) AS acgt, CASE WHEN length(regexp_replace(p, '[^ACGT]', '', 'g')) > 0 THEN length(regexp_replace(p, '[^GC]', '', 'g')) / length(regexp_replace(p, '[^ACGT]', '', 'g')) END AS gc FROM w
