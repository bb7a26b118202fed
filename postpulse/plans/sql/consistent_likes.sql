SELECT ownerUsername, post_count, avg_likes, consistency_score FROM fraud_flags WHERE f_consistent
