SELECT row_id, likesCount, commentsCount, videoPlayCount, videoViewCount, videoDuration
FROM parsed
