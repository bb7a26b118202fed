, captures AS (
  SELECT trim(id) AS id, row_id, ownerUsername, likesCount AS likes, loaded_at
  FROM parsed JOIN (SELECT row_id, t_likes FROM raw_trimmed) USING (row_id)
  WHERE regexp_full_match(trim(id), '\d+') AND likesCount >= 0 AND isfinite(likesCount)
    AND (regexp_full_match(t_likes, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
), steps AS (
  SELECT *, lag(row_id) OVER w AS previous_row_id, likes - lag(likes) OVER w AS likes_gained,
         epoch_us(loaded_at - lag(loaded_at) OVER w) / 86400000000 AS days
  FROM captures WINDOW w AS (PARTITION BY id ORDER BY loaded_at, row_id)
)
SELECT id, row_id, previous_row_id, ownerUsername, likes_gained, days,
       CASE WHEN days <> 0 THEN likes_gained / days END AS likes_per_day
FROM steps WHERE previous_row_id IS NOT NULL
