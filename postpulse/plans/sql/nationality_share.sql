SELECT nationality, count(*) AS posts, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM posts GROUP BY nationality
