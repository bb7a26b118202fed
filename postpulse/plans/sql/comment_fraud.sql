SELECT ownerUsername, avg_comments, avg_plays, comment_to_play_ratio FROM fraud_flags WHERE f_comment
