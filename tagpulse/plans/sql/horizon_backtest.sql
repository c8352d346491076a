-- horizon_backtest: reference result in DuckDB SQL over the tables registered as views.
WITH latest AS (
  SELECT * FROM master_posts
  QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY seq DESC NULLS LAST, hashtag DESC NULLS LAST, content DESC NULLS LAST,
             user_name DESC NULLS LAST, user_loc DESC NULLS LAST, user_id DESC NULLS LAST,
             created_date DESC NULLS LAST, created_day DESC NULLS LAST) = 1
), occ AS (
  SELECT * FROM (
    SELECT tweet_id, user_id, user_loc, created_date, unnest(string_split(lower(regexp_replace(replace(hashtag, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ', ')) AS tag
    FROM latest WHERE hashtag IS NOT NULL AND hashtag <> 'null')
  WHERE tag <> ''
), slots AS (
  SELECT CAST(ceil(created_date / 1800000) AS BIGINT) * 1800000 AS slot, tag, count(*) AS n FROM occ WHERE created_date IS NOT NULL GROUP BY 1, 2
), used AS (
  SELECT slot - 1800000 AS t, tag FROM slots QUALIFY row_number() OVER (PARTITION BY slot ORDER BY n DESC, tag) <= 10
), horizons AS (SELECT unnest([1, 3, 6, 12, 24]) * 3600000 AS h
), views AS (
  SELECT h, u.t, s.tag, sum(n) AS n FROM horizons, (SELECT DISTINCT t FROM used) u, slots s WHERE s.slot > u.t - h AND s.slot <= u.t GROUP BY 1, 2, 3
), shown AS (
  SELECT h, t, tag FROM views QUALIFY row_number() OVER (PARTITION BY h, t ORDER BY n DESC, tag) <= 10
)
SELECT CAST(h AS BIGINT) AS horizon_ms, (SELECT count(DISTINCT t) FROM used) AS ticks, (SELECT count(*) FROM used) AS used_tags,
  count(shown.tag) AS hits, count(shown.tag) / (SELECT count(*) FROM used) AS hit_rate
FROM horizons LEFT JOIN (SELECT s.* FROM shown s JOIN used USING (t, tag)) shown USING (h) GROUP BY h
