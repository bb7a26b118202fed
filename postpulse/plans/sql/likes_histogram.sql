, x AS (
  SELECT log10(likesCount + 1) AS x FROM posts WHERE isfinite(log10(likesCount + 1))
), rng AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM x HAVING count(*) > 0
), b AS (
  SELECT x, lo, hi, (hi - lo) / 50 AS w,
    least(CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER), 49) AS raw_bin
  FROM x, rng
), fixed AS (
  SELECT greatest(CASE WHEN x < lo + raw_bin * w THEN raw_bin - 1
              WHEN x >= lo + raw_bin * w + w AND raw_bin < 49 THEN raw_bin + 1
              ELSE raw_bin END, 0) AS bin FROM b
), counts AS (SELECT bin, count(*) AS posts FROM fixed GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 50) AS bin_start,
  CASE WHEN g.bin = 49 THEN hi ELSE lo + (g.bin + 1) * ((hi - lo) / 50) END AS bin_end,
  coalesce(c.posts, 0) AS posts
FROM rng, (SELECT range AS bin FROM range(50)) g LEFT JOIN counts c ON c.bin = g.bin
