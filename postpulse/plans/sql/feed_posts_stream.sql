-- standalone
feed_caps AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, feed_seq DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS captures
  FROM post_feed
)
SELECT id, feed_seq, received_at, ownerUsername,
  coalesce(CAST(likesCount AS DOUBLE), 0) AS likesCount,
  coalesce(CAST(commentsCount AS DOUBLE), 0) AS commentsCount,
  coalesce(CAST(videoPlayCount AS DOUBLE), 0) AS videoPlayCount,
  coalesce(CAST(videoViewCount AS DOUBLE), 0) AS videoViewCount,
  CASE WHEN videoDuration IS NULL OR isnan(videoDuration) THEN 0 ELSE videoDuration END AS videoDuration,
  list_transform(list_filter(list_transform(coalesce(hashtags, CAST([] AS VARCHAR[])), lambda t: trim(t, '# ')),
                             lambda t: t IS NOT NULL AND length(t) > 0), lambda t: '#' || lower(t)) AS hashtags,
  "timestamp", type, captures
FROM feed_caps WHERE rn = 1
