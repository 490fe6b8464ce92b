WITH kv AS (SELECT shard_file, line_no, l, strpos(l, chr(9)) AS p FROM (SELECT shard_file, line_no, regexp_replace(line, chr(13) || '$', '') AS l FROM word_count_shards)), parsed AS (SELECT shard_file, line_no, CASE WHEN p > 0 THEN substr(l, 1, p - 1) ELSE l END AS key, CASE WHEN p > 0 THEN substr(l, p + 1) END AS value FROM kv) SELECT shard_file, line_no, key, value FROM parsed
