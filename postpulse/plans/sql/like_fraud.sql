SELECT ownerUsername, avg_likes, avg_plays, like_to_play_ratio FROM fraud_flags WHERE f_like
