WITH toks AS (SELECT file_name, line_id, word FROM (SELECT file_name, line_id, unnest(regexp_split_to_array(regexp_replace(regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\p{L}[\p{M}''.:]*)σ([\p{M}''.:]*)($|[^\p{L}\p{M}''.:])', '\1ς\2\3', 'g'), '[,.:;''"()!?^$*%0-9-]', '', 'g'), '[ ' || chr(13) || chr(10) || ']')) AS word FROM text_lines) WHERE word <> '') SELECT word, count(DISTINCT file_name) AS files, count(DISTINCT line_id) AS lines, count(*) AS n FROM toks GROUP BY word
