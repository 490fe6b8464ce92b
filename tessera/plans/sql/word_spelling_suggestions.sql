WITH counts AS MATERIALIZED (WITH toks AS (SELECT word FROM (SELECT unnest(regexp_split_to_array(regexp_replace(regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\p{L}[\p{M}''.:]*)σ([\p{M}''.:]*)($|[^\p{L}\p{M}''.:])', '\1ς\2\3', 'g'), '[,.:;''"()!?^$*%0-9-]', '', 'g'), '[ ' || chr(13) || chr(10) || ']')) AS word FROM text_lines) WHERE word <> '') SELECT word, count(*) AS n FROM toks GROUP BY word),
cuts AS MATERIALIZED (
  SELECT word, n, place, substr(word, 1, place - 1) || substr(word, place + 1) AS rest
  FROM (SELECT word, n, unnest(range(1, length(word) + 1)) AS place FROM counts)
),
pairs AS (
  SELECT a.word, a.n, b.word AS other, b.n AS other_n FROM cuts a JOIN cuts b ON a.place = b.place AND a.rest = b.rest
  UNION ALL
  SELECT a.word, a.n, b.word, b.n FROM cuts a JOIN counts b ON a.rest = b.word
  UNION ALL
  SELECT b.word, b.n, a.word, a.n FROM cuts a JOIN counts b ON a.rest = b.word
)
SELECT word, n, other AS suggestion, other_n AS suggestion_n
FROM (SELECT DISTINCT * FROM pairs WHERE other_n > n)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY other_n DESC, other) = 1
