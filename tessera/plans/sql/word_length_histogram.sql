WITH toks AS (SELECT word FROM (SELECT unnest(regexp_split_to_array(regexp_replace(regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\p{L}[\p{M}''.:]*)σ([\p{M}''.:]*)($|[^\p{L}\p{M}''.:])', '\1ς\2\3', 'g'), '[,.:;''"()!?^$*%0-9-]', '', 'g'), '[ ' || chr(13) || chr(10) || ']')) AS word FROM text_lines) WHERE word <> '') SELECT CAST(length(word) AS INT) AS word_len, count(*) AS n FROM toks WHERE length(word) >= 2 GROUP BY 1
