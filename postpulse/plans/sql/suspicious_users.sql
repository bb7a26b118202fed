SELECT ownerUsername, f_consistent AS consistent_likes, f_like AS like_fraud,
  f_view AS view_fraud, f_spike AS like_spikes, f_comment AS comment_fraud,
  CAST(f_consistent::INT + f_like::INT + f_view::INT + f_spike::INT + f_comment::INT AS INTEGER) AS rules_hit
FROM fraud_flags WHERE f_consistent OR f_like OR f_view OR f_spike OR f_comment
