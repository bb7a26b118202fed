, typed AS (
  SELECT CASE WHEN length(trim(type)) > 0
              THEN upper(substr(trim(type), 1, 1)) || lower(substr(trim(type), 2)) ELSE 'Unknown' END AS media_type,
         likesCount, commentsCount, videoPlayCount,
         CASE WHEN likesCount > 0 THEN commentsCount / likesCount ELSE 0 END AS engagement_rate,
         CASE WHEN like_category = 'Viral' THEN 1.0 ELSE 0.0 END AS viral
  FROM posts
)
SELECT media_type, count(*) AS posts, 100.0 * count(*) / (SELECT count(*) FROM typed) AS pct_posts,
       avg(likesCount) AS avg_likes, avg(commentsCount) AS avg_comments, avg(videoPlayCount) AS avg_plays,
       avg(engagement_rate) AS avg_engagement_rate, avg(viral) AS viral_share
FROM typed GROUP BY media_type
