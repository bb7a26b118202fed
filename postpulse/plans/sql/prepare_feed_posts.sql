-- standalone
feed_caps AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, feed_seq DESC) AS rn FROM post_feed
), latest AS (
  SELECT *, list_filter(list_transform(videoUrl, lambda v: v.url), lambda u: u IS NOT NULL) AS links,
    lower(array_to_string(list_transform(coalesce(hashtags, CAST([] AS VARCHAR[])), lambda t: coalesce(t, '')), ' ')
          || chr(1) || coalesce(caption, '') || chr(1) || coalesce(ownerUsername, '')) AS words,
    coalesce(caption, '') || array_to_string(coalesce(hashtags, CAST([] AS VARCHAR[])), ' ') AS script
  FROM feed_caps WHERE rn = 1 AND likesCount > 0
)
SELECT feed_seq, id, ownerUsername, CAST(likesCount AS DOUBLE) AS likesCount,
  coalesce(CAST(commentsCount AS DOUBLE), 0) AS commentsCount,
  coalesce(CAST(videoPlayCount AS DOUBLE), 0) AS videoPlayCount,
  coalesce(CAST(videoViewCount AS DOUBLE), 0) AS videoViewCount,
  CASE WHEN videoDuration IS NULL OR isnan(videoDuration) THEN 0 ELSE videoDuration END AS videoDuration, caption,
  list_transform(list_filter(list_transform(coalesce(hashtags, CAST([] AS VARCHAR[])), lambda t: trim(t, '# ')),
                             lambda t: t IS NOT NULL AND length(t) > 0), lambda t: '#' || lower(t)) AS hashtags,
  "timestamp", CAST(hour("timestamp") AS INTEGER) AS hour, dayname("timestamp") AS day_of_week,
  CASE WHEN regexp_matches(script, '[\x{0600}-\x{06FF}\x{0750}-\x{077F}\x{08A0}-\x{08FF}\x{FB50}-\x{FDFF}\x{FE70}-\x{FEFF}]')
         OR list_bool_or(list_transform(
              ['#قهوه', '#اسپرسو', '#کافه', '#ایران', '#تهران', '#ایرانی', 'iran', 'tehran', 'persian', 'farsi', 'persia'],
              lambda k: contains(words, k)))
       THEN 'Iranian' ELSE 'International' END AS nationality,
  t.tier AS like_category, type, CASE WHEN len(links) > 0 THEN array_to_string(links, '; ') END AS videoUrl
FROM latest LEFT JOIN like_tiers t ON likesCount >= t.min_likes AND likesCount < t.max_likes
