WITH toks AS (SELECT line_id, word FROM (SELECT line_id, unnest(regexp_split_to_array(regexp_replace(regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\p{L}[\p{M}''.:]*)σ([\p{M}''.:]*)($|[^\p{L}\p{M}''.:])', '\1ς\2\3', 'g'), '[,.:;''"()!?^$*%0-9-]', '', 'g'), '[ ' || chr(13) || chr(10) || ']')) AS word FROM text_lines) WHERE word <> ''), d AS (SELECT DISTINCT word, line_id FROM toks) SELECT word, list(line_id ORDER BY line_id) AS line_ids, count(*) AS lines FROM d GROUP BY word
