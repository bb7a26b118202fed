, post_tags AS (
  SELECT DISTINCT row_id, unnest(hashtags) AS tag, likesCount, commentsCount, like_category FROM posts
)
SELECT tag, count(*) AS posts, avg(likesCount) AS avg_likes,
       avg(CASE WHEN likesCount > 0 THEN commentsCount / likesCount ELSE 0 END) AS avg_engagement_rate,
       avg(CASE WHEN like_category = 'Viral' THEN 1.0 ELSE 0.0 END) AS viral_share
FROM post_tags GROUP BY tag HAVING count(*) >= 3
