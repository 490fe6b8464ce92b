WITH toks AS (SELECT word FROM (SELECT unnest(regexp_split_to_array(regexp_replace(regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\p{L}[\p{M}''.:]*)σ([\p{M}''.:]*)($|[^\p{L}\p{M}''.:])', '\1ς\2\3', 'g'), '[,.:;''"()!?^$*%0-9-]', '', 'g'), '[ ' || chr(13) || chr(10) || ']')) AS word FROM text_lines) WHERE word <> ''), c AS (SELECT word, count(*) AS n FROM toks GROUP BY word) SELECT (SELECT count(*) FROM text_lines) AS lines, CAST(coalesce(sum(n), 0) AS BIGINT) AS tokens, count(*) AS words, count(*) FILTER (WHERE n = 1) AS hapax FROM c
