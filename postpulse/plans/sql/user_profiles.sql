, nat AS (
  SELECT ownerUsername, arg_min(nationality, row_id) AS nationality
  FROM posts WHERE ownerUsername IS NOT NULL GROUP BY ownerUsername
)
SELECT s.ownerUsername, s.post_count, s.avg_likes, s.avg_engagement_rate,
  CAST(m.modal_hour AS INTEGER) AS modal_hour,
  CASE WHEN a.n_rows >= 50 THEN 'high_activity' WHEN a.n_rows >= 20 THEN 'medium_activity' ELSE 'low_activity' END AS activity,
  CASE WHEN a.mean_likes >= 5000 THEN 'high_engagement' WHEN a.mean_likes >= 1000 THEN 'medium_engagement' ELSE 'low_engagement' END AS engagement,
  n.nationality,
  CAST(f.f_consistent::INT + f.f_like::INT + f.f_view::INT + f.f_spike::INT + f.f_comment::INT AS INTEGER) AS rules_hit,
  (f.f_consistent OR f.f_like OR f.f_view OR f.f_spike OR f.f_comment) AS suspicious
FROM user_stats_full s
JOIN user_agg a USING (ownerUsername)
JOIN fraud_flags f USING (ownerUsername)
JOIN nat n USING (ownerUsername)
LEFT JOIN modal m USING (ownerUsername)
