, top AS (
  SELECT tag FROM tag_uses ORDER BY uses DESC, first_seen LIMIT 5
), popular AS (
  SELECT tag FROM top
  UNION ALL
  SELECT tag FROM (VALUES ('#coffee'), ('#espresso')) AS f(tag) WHERE NOT EXISTS (SELECT 1 FROM top)
)
SELECT row_id, list_has_any(hashtags, (SELECT list(tag) FROM popular)) AS has_popular
FROM posts
