WITH rec AS (SELECT *, CAST(sum(CASE WHEN starts_with(value, '>') THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) AS INT) AS record_no FROM fasta_lines), body AS (SELECT file_name, record_no, line_no, regexp_replace(value, '[ ' || chr(9) || chr(13) || chr(10) || ']', '', 'g') AS s FROM rec WHERE record_no > 0 AND NOT starts_with(value, '>')), r AS (SELECT DISTINCT file_name, record_no FROM rec WHERE record_no > 0), s AS (SELECT file_name, record_no, string_agg(s, '' ORDER BY line_no) AS s FROM body GROUP BY 1, 2) SELECT r.file_name, r.record_no, CAST(coalesce(length(s.s), 0) AS BIGINT) AS length, CASE WHEN length(regexp_replace(s.s, '[^ACGTacgt]', '', 'g')) > 0 THEN length(regexp_replace(s.s, '[^GCgc]', '', 'g')) / length(regexp_replace(s.s, '[^ACGTacgt]', '', 'g')) END AS gc, CAST(coalesce(length(regexp_replace(s.s, '[^Nn]', '', 'g')), 0) AS BIGINT) AS n_count, CAST(coalesce(length(regexp_replace(s.s, '[^\p{Ll}]', '', 'g')), 0) AS BIGINT) AS soft_masked, CAST(coalesce(length(regexp_replace(s.s, '[ACGTNacgtn]', '', 'g')), 0) AS BIGINT) AS other FROM r LEFT JOIN s USING (file_name, record_no)
