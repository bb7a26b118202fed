, totals AS (
  SELECT ownerUsername, sum(likesCount) AS total_likes FROM posts WHERE ownerUsername IS NOT NULL GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY total_likes DESC, ownerUsername) AS INTEGER) AS rank,
  ownerUsername, total_likes
FROM totals ORDER BY total_likes DESC, ownerUsername LIMIT 10
