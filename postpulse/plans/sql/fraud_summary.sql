, totals AS (
  SELECT count(*) FILTER (WHERE f_consistent) AS c1, count(*) FILTER (WHERE f_like) AS c2,
    count(*) FILTER (WHERE f_view) AS c3, count(*) FILTER (WHERE f_spike) AS c4,
    count(*) FILTER (WHERE f_comment) AS c5, count(*) AS users_analysed,
    count(*) FILTER (WHERE f_consistent OR f_like OR f_view OR f_spike OR f_comment) AS suspicious_users
  FROM fraud_flags
), rules AS (
  SELECT 'consistent_likes' AS rule, 1 AS rule_order, c1 AS users, users_analysed, suspicious_users FROM totals
  UNION ALL SELECT 'like_fraud', 2, c2, users_analysed, suspicious_users FROM totals
  UNION ALL SELECT 'view_fraud', 3, c3, users_analysed, suspicious_users FROM totals
  UNION ALL SELECT 'like_spikes', 4, c4, users_analysed, suspicious_users FROM totals
  UNION ALL SELECT 'comment_fraud', 5, c5, users_analysed, suspicious_users FROM totals
)
SELECT rule, CAST(rule_order AS INTEGER) AS rule_order, users, users_analysed, suspicious_users,
  CASE WHEN users_analysed > 0 THEN 100.0 * suspicious_users / users_analysed ELSE 0 END AS suspicious_pct,
  (row_number() OVER (ORDER BY users DESC, rule_order) = 1 AND users > 0) AS most_prevalent
FROM rules
