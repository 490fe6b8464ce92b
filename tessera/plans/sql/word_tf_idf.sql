WITH toks AS (SELECT file_name, word FROM (SELECT file_name, unnest(regexp_split_to_array(regexp_replace(regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\p{L}[\p{M}''.:]*)σ([\p{M}''.:]*)($|[^\p{L}\p{M}''.:])', '\1ς\2\3', 'g'), '[,.:;''"()!?^$*%0-9-]', '', 'g'), '[ ' || chr(13) || chr(10) || ']')) AS word FROM text_lines) WHERE word <> ''), c AS (SELECT file_name, word, count(*) AS n FROM toks GROUP BY 1, 2), ft AS (SELECT file_name, sum(n) AS ft FROM c GROUP BY 1), d AS (SELECT word, count(*) AS df FROM c GROUP BY 1), nf AS (SELECT count(DISTINCT file_name) AS nf FROM text_lines) SELECT c.file_name, c.word, c.n, c.n / ft.ft AS tf, ln(nf.nf / d.df) AS idf, (c.n / ft.ft) * ln(nf.nf / d.df) AS tf_idf FROM c JOIN ft USING (file_name) JOIN d USING (word), nf
