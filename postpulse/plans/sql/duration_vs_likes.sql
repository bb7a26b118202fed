SELECT row_id, videoDuration, log10(likesCount + 1) AS log_likes, likesCount
FROM posts WHERE videoDuration > 0 AND (SELECT count(*) FROM posts WHERE videoDuration > 0) > 10
