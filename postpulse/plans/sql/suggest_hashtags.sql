, used AS (
  SELECT DISTINCT ownerUsername, unnest(hashtags) AS tag FROM posts WHERE ownerUsername IS NOT NULL
), users AS (SELECT tag, count(*) AS n FROM used GROUP BY tag),
close AS (
  SELECT a.tag AS t, b.tag AS u, count(*) / sqrt(any_value(n.n) * any_value(m.n)) AS closeness
  FROM used a JOIN used b ON a.ownerUsername = b.ownerUsername AND a.tag <> b.tag
  JOIN users n ON n.tag = a.tag JOIN users m ON m.tag = b.tag GROUP BY ALL
), scores AS (
  SELECT ownerUsername, t AS tag, round(sum(closeness), 9) AS score FROM used JOIN close ON u = tag
  WHERE (ownerUsername, t) NOT IN (SELECT (ownerUsername, tag) FROM used) GROUP BY ALL
)
SELECT ownerUsername, CAST(row_number() OVER (PARTITION BY ownerUsername ORDER BY score DESC, tag) AS INTEGER) AS rank, tag, score
FROM scores WHERE score > 0 QUALIFY rank <= 5
