, f AS (
  SELECT row_id,
    CASE WHEN isfinite(likesCount) THEN likesCount ELSE 0 END AS likesCount,
    CASE WHEN isfinite(commentsCount) THEN commentsCount ELSE 0 END AS commentsCount,
    CASE WHEN isfinite(videoPlayCount) THEN videoPlayCount ELSE 0 END AS videoPlayCount,
    CASE WHEN likesCount > 0 AND isfinite(commentsCount / likesCount) THEN commentsCount / likesCount ELSE 0 END AS engagement_rate,
    CASE WHEN likesCount > 0 AND isfinite(videoPlayCount / likesCount) THEN videoPlayCount / likesCount ELSE 0 END AS play_rate
  FROM posts
), s AS (
  SELECT avg(likesCount) AS m1, stddev_pop(likesCount) AS s1, avg(commentsCount) AS m2, stddev_pop(commentsCount) AS s2,
    avg(videoPlayCount) AS m3, stddev_pop(videoPlayCount) AS s3, avg(engagement_rate) AS m4, stddev_pop(engagement_rate) AS s4,
    avg(play_rate) AS m5, stddev_pop(play_rate) AS s5
  FROM f
)
SELECT row_id,
  CASE WHEN s1 > 0 THEN (likesCount - m1) / s1 ELSE 0 END AS likesCount,
  CASE WHEN s2 > 0 THEN (commentsCount - m2) / s2 ELSE 0 END AS commentsCount,
  CASE WHEN s3 > 0 THEN (videoPlayCount - m3) / s3 ELSE 0 END AS videoPlayCount,
  CASE WHEN s4 > 0 THEN (engagement_rate - m4) / s4 ELSE 0 END AS engagement_rate,
  CASE WHEN s5 > 0 THEN (play_rate - m5) / s5 ELSE 0 END AS play_rate
FROM f, s
