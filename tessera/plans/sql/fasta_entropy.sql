WITH c AS (SELECT base, count(*) AS n FROM (SELECT unnest(regexp_extract_all(upper(value), '[^ ' || chr(9) || chr(13) || chr(10) || ']')) AS base FROM fasta_lines WHERE NOT starts_with(value, '>')) GROUP BY base), p AS (SELECT base, n, n / sum(n) OVER () AS p FROM c) SELECT base, n, -p * log2(p) AS bits, sum(-p * log2(p)) OVER () AS total_bits FROM p
