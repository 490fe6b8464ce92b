SELECT base, count(*) AS n FROM (SELECT unnest(regexp_extract_all(upper(value), '[^ ' || chr(9) || chr(13) || chr(10) || ']')) AS base FROM fasta_lines WHERE NOT starts_with(value, '>')) GROUP BY base
