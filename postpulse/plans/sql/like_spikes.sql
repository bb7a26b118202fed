SELECT ownerUsername, avg_likes, like_spread FROM fraud_flags WHERE f_spike
