-- redelivery_audit: reference result in DuckDB SQL over the tables registered as views.
SELECT tweet_id, CAST(count(*) AS BIGINT) AS writes, CAST(count(DISTINCT seq) AS BIGINT) AS versions,
  min(seq) AS first_seq, max(seq) AS last_seq,
  (count(DISTINCT hashtag) + CASE WHEN count(hashtag) < count(*) THEN 1 ELSE 0 END) > 1 AS tag_changed
FROM master_posts GROUP BY 1 HAVING count(*) >= 2
