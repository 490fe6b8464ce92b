WITH a AS (SELECT line_id, list_filter(regexp_split_to_array(regexp_replace(regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\p{L}[\p{M}''.:]*)σ([\p{M}''.:]*)($|[^\p{L}\p{M}''.:])', '\1ς\2\3', 'g'), '[,.:;''"()!?^$*%0-9-]', '', 'g'), '[ ' || chr(13) || chr(10) || ']'), lambda t: t <> '') AS t FROM text_lines) SELECT line_id, CAST(unnest(range(len(t))) AS INT) AS pos, unnest(t) AS word FROM a
