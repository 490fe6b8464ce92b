WITH records AS (
  SELECT *, CAST(sum(CASE WHEN starts_with(value, '>') THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) AS INT) AS record_no
  FROM fasta_lines
), sequences AS (
  SELECT file_name, record_no, string_agg(regexp_replace(value, '[ ' || chr(9) || chr(13) || chr(10) || ']', '', 'g'), '' ORDER BY line_no) AS s
  FROM records WHERE record_no > 0 AND NOT starts_with(value, '>') GROUP BY ALL
), symbols AS (
  SELECT file_name, record_no, unnest(range(length(s))) AS place, unnest(string_split(s, '')) AS symbol
  FROM sequences WHERE s <> ''
), marked AS (
  SELECT file_name, record_no, place, 'unknown' AS kind FROM symbols WHERE symbol IN ('N', 'n')
  UNION ALL
  SELECT file_name, record_no, place, 'soft_masked' FROM symbols WHERE regexp_full_match(symbol, '\p{Ll}')
), numbered AS (
  SELECT *, place - row_number() OVER (PARTITION BY file_name, record_no, kind ORDER BY place) AS run FROM marked
)
SELECT file_name, record_no, kind, min(place) AS start, max(place) + 1 AS "end"
FROM numbered GROUP BY file_name, record_no, kind, run
