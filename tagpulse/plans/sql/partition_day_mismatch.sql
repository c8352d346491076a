-- partition_day_mismatch: reference result in DuckDB SQL over the tables registered as views.
SELECT tweet_id, seq, created_date, created_day, (DATE '1970-01-01' + CAST(floor(created_date / 86400000) AS INTEGER)) AS expected_day
FROM master_posts WHERE created_day IS DISTINCT FROM (DATE '1970-01-01' + CAST(floor(created_date / 86400000) AS INTEGER))
