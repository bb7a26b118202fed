, dated AS (
  SELECT p.*, CAST(date_trunc('month', f.exported_at) AS DATE) AS month
  FROM posts p JOIN export_files f USING (export_id)
), months AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT month FROM dated)
), rounded AS (
  SELECT month, ownerUsername, count(id) AS n,
    round_even(avg(likesCount) * 100, 0) / 100 AS likes,
    round_even(coalesce(stddev_samp(likesCount), 0) * 100, 0) / 100 AS sd,
    round_even(max(likesCount) * 100, 0) / 100 - round_even(min(likesCount) * 100, 0) / 100 AS spread,
    round_even(avg(commentsCount) * 100, 0) / 100 AS comments,
    round_even(avg(videoPlayCount) * 100, 0) / 100 AS plays
  FROM dated WHERE ownerUsername IS NOT NULL GROUP BY ALL
), hits AS (
  SELECT month, ownerUsername,
    CAST(coalesce(CASE WHEN likes > 0 THEN sd / (likes + 0.000001) ELSE 0 END < 0.1 AND n > 5 AND likes > 100, false) AS INT)
    + CAST(coalesce(plays > 0 AND likes / (plays + 0.000001) > 2 AND likes > 100, false) AS INT)
    + CAST(coalesce(likes > 0 AND plays / (likes + 0.000001) > 50 AND plays > 1000, false) AS INT)
    + CAST(coalesce(likes > 0 AND spread > 10 * likes, false) AS INT)
    + CAST(coalesce(plays > 0 AND comments / (plays + 0.000001) > 0.5 AND comments > 20, false) AS INT) AS rules_hit
  FROM rounded
), suspicious AS (SELECT * FROM hits WHERE rules_hit > 0),
earlier AS (SELECT m.month, s.ownerUsername FROM suspicious s JOIN months m ON m.previous = s.month)
SELECT coalesce(s.month, e.month) AS month, coalesce(s.ownerUsername, e.ownerUsername) AS ownerUsername,
  CASE WHEN s.month IS NULL THEN 'cleared' WHEN e.month IS NULL THEN 'new' ELSE 'continued' END AS change,
  CAST(coalesce(s.rules_hit, 0) AS INTEGER) AS rules_hit
FROM suspicious s FULL JOIN earlier e ON s.month = e.month AND s.ownerUsername = e.ownerUsername
