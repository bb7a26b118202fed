-- standalone
feed_caps AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, feed_seq DESC) AS rn
  FROM post_feed
)
SELECT ownerUsername, count(*) AS posts, sum(coalesce(CAST(likesCount AS DOUBLE), 0)) AS total_likes,
  sum(coalesce(CAST(commentsCount AS DOUBLE), 0)) AS total_comments, max(received_at) AS last_received_at
FROM feed_caps WHERE rn = 1 AND ownerUsername IS NOT NULL GROUP BY ownerUsername
