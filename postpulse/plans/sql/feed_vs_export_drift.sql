, keyed AS (
  SELECT trim(id) AS key, row_id, loaded_at, likesCount
  FROM parsed WHERE regexp_full_match(trim(id), '\d+')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY loaded_at DESC, row_id DESC) AS rn,
         count(*) OVER (PARTITION BY key) AS versions
  FROM keyed
), feed_caps AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, feed_seq DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS captures
  FROM post_feed
)
SELECT r.key AS id, r.likesCount AS export_likes, coalesce(CAST(f.likesCount AS DOUBLE), 0) AS feed_likes,
  coalesce(CAST(f.likesCount AS DOUBLE), 0) - r.likesCount AS likes_diff,
  r.loaded_at AS export_loaded_at, f.received_at AS feed_received_at,
  r.versions AS export_versions, f.captures AS feed_captures
FROM ranked r JOIN feed_caps f ON f.id = r.key AND f.rn = 1
WHERE r.rn = 1
