SELECT hour, count(*) AS posts FROM posts WHERE hour IS NOT NULL GROUP BY hour
