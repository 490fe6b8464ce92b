WITH n AS (SELECT nfc_normalize(value) AS value FROM text_lines), toks AS (SELECT word FROM (SELECT unnest(regexp_split_to_array(regexp_replace(regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\p{L}[\p{M}''.:]*)σ([\p{M}''.:]*)($|[^\p{L}\p{M}''.:])', '\1ς\2\3', 'g'), '[,.:;''"()!?^$*%0-9-]', '', 'g'), '[ ' || chr(13) || chr(10) || ']')) AS word FROM n) WHERE word <> '') SELECT word, count(*) AS n FROM toks GROUP BY word
