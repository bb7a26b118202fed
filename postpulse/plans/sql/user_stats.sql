SELECT ownerUsername, post_count, avg_likes, std_likes, max_likes, avg_comments, avg_plays,
       likes_variation_coeff, avg_engagement_rate
FROM user_stats_full
