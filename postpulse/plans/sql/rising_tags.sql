, newest AS (
  SELECT max(CAST("timestamp" AS DATE)) AS d FROM posts WHERE "timestamp" IS NOT NULL
), post_tag_days AS (
  SELECT DISTINCT row_id, unnest(hashtags) AS tag, CAST("timestamp" AS DATE) AS day
  FROM posts WHERE "timestamp" IS NOT NULL
), windows AS (
  SELECT tag,
    count(*) FILTER (WHERE n.d - t.day < 28) AS recent_posts,
    count(*) FILTER (WHERE n.d - t.day >= 28) AS previous_posts
  FROM post_tag_days t, newest n
  WHERE n.d - t.day < 56
  GROUP BY tag
)
SELECT tag, CAST(recent_posts AS BIGINT) AS recent_posts, CAST(previous_posts AS BIGINT) AS previous_posts,
  CASE WHEN previous_posts > 0 THEN recent_posts / previous_posts END AS growth,
  recent_posts >= 3 AND recent_posts >= 2.0 * previous_posts AS rising
FROM windows
