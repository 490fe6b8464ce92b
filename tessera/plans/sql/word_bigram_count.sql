WITH a AS (SELECT list_filter(regexp_split_to_array(regexp_replace(regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\p{L}[\p{M}''.:]*)σ([\p{M}''.:]*)($|[^\p{L}\p{M}''.:])', '\1ς\2\3', 'g'), '[,.:;''"()!?^$*%0-9-]', '', 'g'), '[ ' || chr(13) || chr(10) || ']'), lambda t: t <> '') AS t FROM text_lines), b AS (SELECT t, unnest(range(1, len(t))) AS i FROM a WHERE len(t) > 1) SELECT t[i] AS first, t[i + 1] AS second, count(*) AS n FROM b GROUP BY 1, 2
