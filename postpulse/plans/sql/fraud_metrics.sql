SELECT ownerUsername, post_count, avg_likes, std_likes, min_likes, max_likes, avg_comments,
       std_comments, avg_plays, std_plays, like_spread, consistency_score, like_to_play_ratio,
       play_to_like_ratio, comment_to_play_ratio
FROM fraud
