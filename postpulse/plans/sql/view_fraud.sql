SELECT ownerUsername, avg_likes, avg_plays, play_to_like_ratio FROM fraud_flags WHERE f_view
