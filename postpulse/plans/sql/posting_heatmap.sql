, days AS (
  SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                        (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) AS d(day_index, day_of_week)
), grid AS (
  SELECT d.day_index, d.day_of_week, CAST(h.hour AS INTEGER) AS hour
  FROM days d CROSS JOIN (SELECT unnest(range(24)) AS hour) h
), cells AS (
  SELECT day_of_week, hour, count(*) AS posts, avg(likesCount) AS avg_likes
  FROM posts WHERE day_of_week IS NOT NULL AND hour BETWEEN 0 AND 23 GROUP BY ALL
)
SELECT CAST(g.day_index AS INTEGER) AS day_index, g.day_of_week, g.hour,
       CAST(coalesce(c.posts, 0) AS BIGINT) AS posts, coalesce(c.avg_likes, 0.0) AS avg_likes
FROM grid g LEFT JOIN cells c USING (day_of_week, hour)
