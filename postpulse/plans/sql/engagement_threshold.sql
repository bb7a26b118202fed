SELECT quantile_cont(avg_engagement_rate, 0.75) AS threshold FROM user_stats_full
