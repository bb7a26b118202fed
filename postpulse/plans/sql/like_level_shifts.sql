, latest AS (
  SELECT row_id FROM raw WHERE regexp_full_match(trim(id), '\d+')
  QUALIFY row_number() OVER (PARTITION BY trim(id) ORDER BY loaded_at DESC NULLS LAST, row_id DESC) = 1
), once AS (
  SELECT ownerUsername, "timestamp" AS ts, likesCount, log10(likesCount) AS y FROM posts
  WHERE row_id IN (SELECT row_id FROM latest) AND ownerUsername IS NOT NULL AND "timestamp" IS NOT NULL AND isfinite(likesCount)
), splits AS (
  SELECT m.ownerUsername, m.ts, count(*) FILTER (o.ts < m.ts) AS n1, count(*) FILTER (o.ts >= m.ts) AS n2,
    avg(y) FILTER (o.ts < m.ts) AS y1, avg(y) FILTER (o.ts >= m.ts) AS y2,
    1 - (n1 * var_pop(y) FILTER (o.ts < m.ts) + n2 * var_pop(y) FILTER (o.ts >= m.ts)) / nullif(count(*) * var_pop(y), 0) AS explained
  FROM (SELECT DISTINCT ownerUsername, ts FROM once) m JOIN once o USING (ownerUsername)
  GROUP BY m.ownerUsername, m.ts HAVING n1 >= 5 AND n2 >= 5 AND min(likesCount) < max(likesCount)
)
SELECT ownerUsername, ts AS shifted_at, n1 AS posts_before, n2 AS posts_after, pow(10, y1) AS likes_before, pow(10, y2) AS likes_after, explained
FROM splits QUALIFY row_number() OVER (PARTITION BY ownerUsername ORDER BY round(explained, 12) DESC, ts) = 1
