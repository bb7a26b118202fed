, per AS (
  SELECT nationality, ownerUsername, avg(likesCount) AS avg_likes, count(*) AS posts
  FROM posts WHERE ownerUsername IS NOT NULL AND nationality IN ('Iranian', 'International')
  GROUP BY ALL HAVING count(*) >= 3
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY nationality ORDER BY avg_likes DESC, ownerUsername) AS INTEGER) AS rank
  FROM per
)
SELECT nationality, rank, ownerUsername, avg_likes, posts FROM ranked WHERE rank <= 10
