SELECT row_id,
  CASE WHEN likesCount > 0 THEN commentsCount / likesCount ELSE 0 END AS engagement_rate,
  CASE WHEN likesCount > 0 THEN videoPlayCount / likesCount ELSE 0 END AS play_rate,
  CASE WHEN videoPlayCount > 0 THEN likesCount / videoPlayCount ELSE 0 END AS likes_per_play
FROM posts
