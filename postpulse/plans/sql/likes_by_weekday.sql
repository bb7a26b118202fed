, days AS (
  SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                        (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) AS d(day_index, day_of_week)
), means AS (
  SELECT day_of_week, avg(likesCount) AS avg_likes FROM posts WHERE day_of_week IS NOT NULL GROUP BY ALL
)
SELECT CAST(d.day_index AS INTEGER) AS day_index, d.day_of_week, coalesce(m.avg_likes, 0) AS avg_likes
FROM days d LEFT JOIN means m USING (day_of_week)
