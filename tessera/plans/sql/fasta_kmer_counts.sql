WITH rec AS (SELECT *, CAST(sum(CASE WHEN starts_with(value, '>') THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) AS INT) AS record_no FROM fasta_lines), body AS (SELECT file_name, record_no, line_no, regexp_replace(value, '[ ' || chr(9) || chr(13) || chr(10) || ']', '', 'g') AS s FROM rec WHERE record_no > 0 AND NOT starts_with(value, '>')), seq AS (SELECT file_name, record_no, upper(string_agg(s, '' ORDER BY line_no)) AS s FROM body GROUP BY 1, 2), k AS (SELECT substr(s, i, 3) AS kmer FROM (SELECT s, unnest(range(1, length(s) - 1)) AS i FROM seq WHERE length(s) >= 3)) SELECT kmer, count(*) AS n FROM k WHERE regexp_full_match(kmer, '[ACGT]{3}') GROUP BY kmer
