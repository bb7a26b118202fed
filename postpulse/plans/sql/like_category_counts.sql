, counts AS (
  SELECT like_category, count(*) AS posts FROM posts WHERE like_category IS NOT NULL GROUP BY ALL
)
SELECT t.tier, CAST(t.tier_rank AS INTEGER) AS tier_rank, coalesce(c.posts, 0) AS posts
FROM like_tiers t LEFT JOIN counts c ON c.like_category = t.tier
