-- backfill_master_from_statuses: reference result in DuckDB SQL over the tables registered as views.
WITH matches AS (
  SELECT DISTINCT s.id, p.phrase_id
  FROM (SELECT DISTINCT id, list_distinct(list_transform(list_filter(regexp_split_to_array(coalesce(text, ''), '[^\p{L}\p{N}_]+'), lambda w: w <> ''), lambda w: lower(regexp_replace(replace(w, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')))) AS words FROM statuses) s
  JOIN (SELECT phrase_id, list_distinct(list_transform(list_filter(regexp_split_to_array(phrase, '[^\p{L}\p{N}_]+'), lambda w: w <> ''), lambda w: lower(w))) AS pw FROM tracked_phrases) p
    ON len(p.pw) > 0 AND list_has_all(s.words, p.pw)
), posts AS (
  SELECT s.id AS tweet_id, s."user".id AS user_id, s."user".name AS user_name, s."user".location AS user_loc,
    CASE WHEN s.retweeted_status IS NOT NULL THEN s.retweeted_status.text ELSE s.text END AS content,
    coalesce(array_to_string(list_transform(s.hashtag_entities, lambda e: coalesce(e.text, 'null')), ', '), '') AS hashtag,
    epoch_ms(s.created_at) AS created_date
  FROM statuses s WHERE s.lang = 'en' AND s.id IN (SELECT id FROM matches)
)
SELECT DISTINCT tweet_id, user_id, user_name, user_loc, content, hashtag, created_date, (DATE '1970-01-01' + CAST(floor(created_date / 86400000) AS INTEGER)) AS created_day FROM posts
