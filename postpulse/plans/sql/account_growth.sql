, weekly AS (
  SELECT ownerUsername, CAST(date_trunc('week', "timestamp") AS DATE) AS week_start,
         count(*) AS posts, sum(likesCount) AS total_likes
  FROM posts WHERE ownerUsername IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY ownerUsername, CAST(date_trunc('week', "timestamp") AS DATE)
)
SELECT w.ownerUsername, w.week_start, w.posts, w.total_likes,
  coalesce(p.posts, 0) AS prev_posts, coalesce(p.total_likes, 0.0) AS prev_likes,
  CASE WHEN p.total_likes > 0 THEN w.total_likes / p.total_likes END AS likes_ratio,
  coalesce(p.total_likes > 0 AND w.total_likes / p.total_likes >= 10, false) AS sudden_growth
FROM weekly w
LEFT JOIN weekly p ON p.ownerUsername = w.ownerUsername AND p.week_start = w.week_start - 7
