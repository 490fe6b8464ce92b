WITH clean AS (SELECT file_name, line_no, regexp_replace(replace(value, chr(13), ''), ' +$', '') AS value FROM fasta_lines), rec AS (SELECT *, CAST(sum(CASE WHEN starts_with(value, '>') THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) AS INT) AS record_no FROM clean), body AS (SELECT file_name, record_no, line_no, regexp_replace(value, '[ ' || chr(9) || chr(13) || chr(10) || ']', '', 'g') AS s FROM rec WHERE record_no > 0 AND NOT starts_with(value, '>')), h AS (SELECT file_name, record_no, value AS header FROM rec WHERE record_no > 0 AND starts_with(value, '>')), s AS (SELECT file_name, record_no, string_agg(s, '' ORDER BY line_no) AS s FROM body GROUP BY 1, 2) SELECT h.file_name, h.record_no, regexp_extract(header, '^>(\S*)', 1) AS seq_id, regexp_replace(regexp_extract(header, '^>\S*(.*)$', 1), '^\s+|\s+$', '', 'g') AS description, coalesce(s.s, '') AS sequence, CAST(length(coalesce(s.s, '')) AS BIGINT) AS length FROM h LEFT JOIN s USING (file_name, record_no)
