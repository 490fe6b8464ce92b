SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE value = '') AS empty_lines, CAST(sum(len(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\p{L}[\p{M}''.:]*)σ([\p{M}''.:]*)($|[^\p{L}\p{M}''.:])', '\1ς\2\3', 'g'), '[,.:;''"()!?^$*%0-9-]', '', 'g'), '[ ' || chr(13) || chr(10) || ']'), lambda t: t <> ''))) AS BIGINT) AS tokens, CAST(max(length(value)) AS INT) AS max_chars, max(line_no) AS last_line FROM text_lines GROUP BY file_name
