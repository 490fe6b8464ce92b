WITH kv AS (SELECT shard_file, line_no, l, strpos(l, chr(9)) AS p FROM (SELECT shard_file, line_no, regexp_replace(line, chr(13) || '$', '') AS l FROM word_count_shards)), parsed AS (SELECT shard_file, line_no, CASE WHEN p > 0 THEN substr(l, 1, p - 1) ELSE l END AS key, CASE WHEN p > 0 THEN substr(l, p + 1) END AS value FROM kv), valid AS (SELECT shard_file, key AS word, TRY_CAST(value AS BIGINT) AS c FROM parsed WHERE key <> '' AND regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) SELECT regexp_extract(shard_file, '^(.*)/[^/]*$', 1) AS run, word, CAST(sum(c) AS BIGINT) AS n, count(DISTINCT shard_file) AS shards FROM valid GROUP BY 1, 2
